-- split_runs: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, (('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) AS u, (CASE WHEN (('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part FROM (SELECT DISTINCT run_id FROM test_runs);
