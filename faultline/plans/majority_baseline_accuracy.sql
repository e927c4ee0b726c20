-- majority_baseline_accuracy: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT 'test_runs' AS dataset, majority_class, accuracy FROM (SELECT cls AS majority_class, test_rows / sum(test_rows) OVER () AS accuracy, row_number() OVER (ORDER BY train_rows DESC, ord) AS rk FROM (SELECT CAST(CAST(label AS INTEGER) AS VARCHAR) AS cls, label AS ord, count(*) FILTER (WHERE part = 'train') AS train_rows, count(*) FILTER (WHERE part = 'test') AS test_rows FROM (SELECT run_id, uploaded_at, (CASE WHEN (('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [supply_v, load_ma, temp_c, leak_sccm, vib_g, cycle_count, retest_count, fault_a, fault_b, fault_c] AS features, label FROM (SELECT * FROM (SELECT run_id, uploaded_at, CAST(test_tag AS DOUBLE) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs WHERE test_tag IN ('0', '1')) WHERE NOT (supply_v IS NULL OR isnan(supply_v)) AND NOT (load_ma IS NULL OR isnan(load_ma)) AND NOT (temp_c IS NULL OR isnan(temp_c)) AND NOT (leak_sccm IS NULL OR isnan(leak_sccm)) AND NOT (vib_g IS NULL OR isnan(vib_g)) AND NOT (cycle_count IS NULL OR isnan(cycle_count)) AND NOT (retest_count IS NULL OR isnan(retest_count)) AND NOT (fault_a IS NULL OR isnan(fault_a)) AND NOT (fault_b IS NULL OR isnan(fault_b)) AND NOT (fault_c IS NULL OR isnan(fault_c)))) GROUP BY 1, 2)) WHERE rk = 1 UNION ALL SELECT 'specimens' AS dataset, majority_class, accuracy FROM (SELECT cls AS majority_class, test_rows / sum(test_rows) OVER () AS accuracy, row_number() OVER (ORDER BY train_rows DESC, ord) AS rk FROM (SELECT species AS cls, class AS ord, count(*) FILTER (WHERE part = 'train') AS train_rows, count(*) FILTER (WHERE part = 'test') AS test_rows FROM (SELECT r.specimen_id, r.part, [CASE WHEN s0 = 0 THEN 0.0 ELSE (r.raw[1] - m0) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE (r.raw[2] - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE (r.raw[3] - m2) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE (r.raw[4] - m3) / s3 END] AS features, r.class, r.species, r.petal_length FROM (SELECT s.specimen_id, s.species, (CASE WHEN (('0x' || substr(md5('6:' || CAST(s.specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [s.sepal_length, s.sepal_width, s.petal_length, s.petal_width] AS raw, CAST(d.idx AS DOUBLE) AS class, s.petal_length FROM specimens s LEFT JOIN (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT species AS value, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)) d ON s.species = d.value WHERE NOT (s.sepal_length IS NULL OR isnan(s.sepal_length)) AND NOT (s.sepal_width IS NULL OR isnan(s.sepal_width)) AND NOT (s.petal_length IS NULL OR isnan(s.petal_length)) AND NOT (s.petal_width IS NULL OR isnan(s.petal_width))) r, (SELECT avg(raw[1]) AS m0, stddev_pop(raw[1]) AS s0, avg(raw[2]) AS m1, stddev_pop(raw[2]) AS s1, avg(raw[3]) AS m2, stddev_pop(raw[3]) AS s2, avg(raw[4]) AS m3, stddev_pop(raw[4]) AS s3 FROM (SELECT s.specimen_id, s.species, (CASE WHEN (('0x' || substr(md5('6:' || CAST(s.specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [s.sepal_length, s.sepal_width, s.petal_length, s.petal_width] AS raw, CAST(d.idx AS DOUBLE) AS class, s.petal_length FROM specimens s LEFT JOIN (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT species AS value, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)) d ON s.species = d.value WHERE NOT (s.sepal_length IS NULL OR isnan(s.sepal_length)) AND NOT (s.sepal_width IS NULL OR isnan(s.sepal_width)) AND NOT (s.petal_length IS NULL OR isnan(s.petal_length)) AND NOT (s.petal_width IS NULL OR isnan(s.petal_width))) WHERE part = 'train') st) GROUP BY 1, 2)) WHERE rk = 1;
