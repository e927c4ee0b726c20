-- invalid_feature_counts: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH c AS (SELECT run_id, uploaded_at, (CASE WHEN regexp_full_match(test_tag, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(test_tag) AS DOUBLE) END) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs) SELECT 'label' AS column_name, 0 AS position, count(*) FILTER (WHERE label IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(label)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'supply_v' AS column_name, 1 AS position, count(*) FILTER (WHERE supply_v IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(supply_v)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'load_ma' AS column_name, 2 AS position, count(*) FILTER (WHERE load_ma IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(load_ma)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'temp_c' AS column_name, 3 AS position, count(*) FILTER (WHERE temp_c IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(temp_c)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'leak_sccm' AS column_name, 4 AS position, count(*) FILTER (WHERE leak_sccm IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(leak_sccm)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'vib_g' AS column_name, 5 AS position, count(*) FILTER (WHERE vib_g IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(vib_g)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'cycle_count' AS column_name, 6 AS position, count(*) FILTER (WHERE cycle_count IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(cycle_count)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'retest_count' AS column_name, 7 AS position, count(*) FILTER (WHERE retest_count IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(retest_count)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'fault_a' AS column_name, 8 AS position, count(*) FILTER (WHERE fault_a IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(fault_a)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'fault_b' AS column_name, 9 AS position, count(*) FILTER (WHERE fault_b IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(fault_b)) AS nan_rows, count(*) AS rows FROM c UNION ALL SELECT 'fault_c' AS column_name, 10 AS position, count(*) FILTER (WHERE fault_c IS NULL) AS null_rows, count(*) FILTER (WHERE isnan(fault_c)) AS nan_rows, count(*) AS rows FROM c;
