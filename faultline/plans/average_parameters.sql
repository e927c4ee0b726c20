-- average_parameters: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT train_id, round_no, CAST(pos AS INTEGER) AS pos, sum(CASE WHEN rows_seen > 0 THEN rows_seen * p END) / NULLIF(sum(CASE WHEN rows_seen > 0 THEN rows_seen END), 0) AS value, count(*) FILTER (WHERE rows_seen > 0) AS workers, sum(rows_seen) AS rows FROM (SELECT train_id, round_no, rows_seen, unnest(params) AS p, unnest(range(len(params))) AS pos FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY train_id, round_no, worker ORDER BY reported_at, snapshot_id) AS rk FROM param_snapshots) WHERE rk = 1)) GROUP BY 1, 2, 3;
