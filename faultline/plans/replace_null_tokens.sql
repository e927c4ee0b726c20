-- replace_null_tokens: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, CASE WHEN test_tag = 'Null' THEN '0' ELSE test_tag END AS test_tag, station_id, CASE WHEN product_code = 'Null' THEN '0' ELSE product_code END AS product_code, day_no, tested_at, uploaded_at, supply_v, CASE WHEN load_ma = 'Null' THEN '0' ELSE load_ma END AS load_ma, temp_c, CASE WHEN leak_sccm = 'Null' THEN '0' ELSE leak_sccm END AS leak_sccm, vib_g, cycle_count, retest_count, fault_a, fault_b, fault_c, CASE WHEN firmware = 'Null' THEN '0' ELSE firmware END AS firmware, CASE WHEN operator_note = 'Null' THEN '0' ELSE operator_note END AS operator_note FROM test_runs;
