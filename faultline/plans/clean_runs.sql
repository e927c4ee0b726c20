-- clean_runs: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, (CASE WHEN regexp_full_match((CASE WHEN test_tag IS NULL OR test_tag = 'Null' THEN '0' ELSE test_tag END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN test_tag IS NULL OR test_tag = 'Null' THEN '0' ELSE test_tag END)) AS DOUBLE) END) AS test_tag, CAST(station_id AS DOUBLE) AS station_id, (CASE WHEN regexp_full_match((CASE WHEN product_code IS NULL OR product_code = 'Null' THEN '0' ELSE product_code END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN product_code IS NULL OR product_code = 'Null' THEN '0' ELSE product_code END)) AS DOUBLE) END) AS product_code, CAST(day_no AS DOUBLE) AS day_no, (epoch_us(tested_at) / 1000000.0) AS tested_at, (epoch_us(uploaded_at) / 1000000.0) AS uploaded_at, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c, (CASE WHEN regexp_full_match((CASE WHEN firmware IS NULL OR firmware = 'Null' THEN '0' ELSE firmware END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN firmware IS NULL OR firmware = 'Null' THEN '0' ELSE firmware END)) AS DOUBLE) END) AS firmware, (CASE WHEN regexp_full_match((CASE WHEN operator_note IS NULL OR operator_note = 'Null' THEN '0' ELSE operator_note END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN operator_note IS NULL OR operator_note = 'Null' THEN '0' ELSE operator_note END)) AS DOUBLE) END) AS operator_note FROM test_runs;
