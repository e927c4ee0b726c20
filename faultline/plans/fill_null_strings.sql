-- fill_null_strings: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT run_id, coalesce(test_tag, '0') AS test_tag, station_id, coalesce(product_code, '0') AS product_code, day_no, tested_at, uploaded_at, supply_v, coalesce(load_ma, '0') AS load_ma, temp_c, coalesce(leak_sccm, '0') AS leak_sccm, vib_g, cycle_count, retest_count, fault_a, fault_b, fault_c, coalesce(firmware, '0') AS firmware, coalesce(operator_note, '0') AS operator_note FROM test_runs;
