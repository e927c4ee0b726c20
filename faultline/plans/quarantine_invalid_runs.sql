-- quarantine_invalid_runs: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH c AS (SELECT run_id, uploaded_at, (CASE WHEN regexp_full_match(test_tag, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(test_tag) AS DOUBLE) END) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs) SELECT run_id, uploaded_at, CASE WHEN label IS NULL THEN 'bad_label' ELSE 'bad_feature' END AS reason, list_filter([CASE WHEN (label IS NULL OR isnan(label)) THEN 'label' END, CASE WHEN (supply_v IS NULL OR isnan(supply_v)) THEN 'supply_v' END, CASE WHEN (load_ma IS NULL OR isnan(load_ma)) THEN 'load_ma' END, CASE WHEN (temp_c IS NULL OR isnan(temp_c)) THEN 'temp_c' END, CASE WHEN (leak_sccm IS NULL OR isnan(leak_sccm)) THEN 'leak_sccm' END, CASE WHEN (vib_g IS NULL OR isnan(vib_g)) THEN 'vib_g' END, CASE WHEN (cycle_count IS NULL OR isnan(cycle_count)) THEN 'cycle_count' END, CASE WHEN (retest_count IS NULL OR isnan(retest_count)) THEN 'retest_count' END, CASE WHEN (fault_a IS NULL OR isnan(fault_a)) THEN 'fault_a' END, CASE WHEN (fault_b IS NULL OR isnan(fault_b)) THEN 'fault_b' END, CASE WHEN (fault_c IS NULL OR isnan(fault_c)) THEN 'fault_c' END], lambda x: x IS NOT NULL) AS bad_columns FROM c WHERE (label IS NULL OR isnan(label)) OR (supply_v IS NULL OR isnan(supply_v)) OR (load_ma IS NULL OR isnan(load_ma)) OR (temp_c IS NULL OR isnan(temp_c)) OR (leak_sccm IS NULL OR isnan(leak_sccm)) OR (vib_g IS NULL OR isnan(vib_g)) OR (cycle_count IS NULL OR isnan(cycle_count)) OR (retest_count IS NULL OR isnan(retest_count)) OR (fault_a IS NULL OR isnan(fault_a)) OR (fault_b IS NULL OR isnan(fault_b)) OR (fault_c IS NULL OR isnan(fault_c));
