-- zero_fill_features: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH c AS (SELECT run_id, uploaded_at, (CASE WHEN regexp_full_match(test_tag, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(test_tag) AS DOUBLE) END) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs) SELECT run_id, uploaded_at, label, CASE WHEN (supply_v IS NULL OR isnan(supply_v)) THEN 0.0 ELSE supply_v END AS supply_v, CASE WHEN (load_ma IS NULL OR isnan(load_ma)) THEN 0.0 ELSE load_ma END AS load_ma, CASE WHEN (temp_c IS NULL OR isnan(temp_c)) THEN 0.0 ELSE temp_c END AS temp_c, CASE WHEN (leak_sccm IS NULL OR isnan(leak_sccm)) THEN 0.0 ELSE leak_sccm END AS leak_sccm, CASE WHEN (vib_g IS NULL OR isnan(vib_g)) THEN 0.0 ELSE vib_g END AS vib_g, CASE WHEN (cycle_count IS NULL OR isnan(cycle_count)) THEN 0.0 ELSE cycle_count END AS cycle_count, CASE WHEN (retest_count IS NULL OR isnan(retest_count)) THEN 0.0 ELSE retest_count END AS retest_count, CASE WHEN (fault_a IS NULL OR isnan(fault_a)) THEN 0.0 ELSE fault_a END AS fault_a, CASE WHEN (fault_b IS NULL OR isnan(fault_b)) THEN 0.0 ELSE fault_b END AS fault_b, CASE WHEN (fault_c IS NULL OR isnan(fault_c)) THEN 0.0 ELSE fault_c END AS fault_c FROM c WHERE label IS NOT NULL;
