-- clean_features_only: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, uploaded_at, (CASE WHEN regexp_full_match(test_tag, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(test_tag) AS DOUBLE) END) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs;
