"""Reference SQL (DuckDB) for the jobs whose result SQL can state.

Each job with reference SQL has a ``<job name>.sql`` file beside its code (in
``faultline/plans/`` or ``faultline/streaming/``). The SQL computes, from the
raw tables registered as views under their own names, what the job returns;
the test suite runs both and compares them as multisets. It restates the
rules of each job in plain set-based form and shares no code with the Spark
jobs, so a disagreement points at a real difference in meaning.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SQL_FOLDERS = (os.path.join(_PACKAGE, "plans"), os.path.join(_PACKAGE, "streaming"))

TABLES = ("test_runs", "specimens", "upload_lines", "vector_dumps", "param_snapshots", "stations")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text, from the ``.sql`` files beside the jobs."""
    out = {}
    for folder in SQL_FOLDERS:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    out[name[: -len(".sql")]] = f.read()
    return out


ORACLES = reference_sql()


def register_tables(con, root: str) -> None:
    """Register the Parquet tables under ``root`` as DuckDB views named after them."""
    for t in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
