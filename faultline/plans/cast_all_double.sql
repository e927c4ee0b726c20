-- cast_all_double: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, (CASE WHEN regexp_full_match(test_tag, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(test_tag) AS DOUBLE) END) AS test_tag, CAST(station_id AS DOUBLE) AS station_id, (CASE WHEN regexp_full_match(product_code, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(product_code) AS DOUBLE) END) AS product_code, CAST(day_no AS DOUBLE) AS day_no, (epoch_us(tested_at) / 1000000.0) AS tested_at, (epoch_us(uploaded_at) / 1000000.0) AS uploaded_at, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match(load_ma, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(load_ma) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match(leak_sccm, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(leak_sccm) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c, (CASE WHEN regexp_full_match(firmware, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(firmware) AS DOUBLE) END) AS firmware, (CASE WHEN regexp_full_match(operator_note, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(operator_note) AS DOUBLE) END) AS operator_note FROM test_runs;
