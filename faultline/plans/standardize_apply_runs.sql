-- standardize_apply_runs: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT e.run_id, e.uploaded_at, e.part, [CASE WHEN s0 = 0 THEN 0.0 ELSE (e.features[1] - m0) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE (e.features[2] - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE (e.features[3] - m2) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE (e.features[4] - m3) / s3 END, CASE WHEN s4 = 0 THEN 0.0 ELSE (e.features[5] - m4) / s4 END, CASE WHEN s5 = 0 THEN 0.0 ELSE (e.features[6] - m5) / s5 END, CASE WHEN s6 = 0 THEN 0.0 ELSE (e.features[7] - m6) / s6 END, CASE WHEN s7 = 0 THEN 0.0 ELSE (e.features[8] - m7) / s7 END, CASE WHEN s8 = 0 THEN 0.0 ELSE (e.features[9] - m8) / s8 END, CASE WHEN s9 = 0 THEN 0.0 ELSE (e.features[10] - m9) / s9 END] AS features, e.label FROM (SELECT run_id, uploaded_at, (CASE WHEN (('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [supply_v, load_ma, temp_c, leak_sccm, vib_g, cycle_count, retest_count, fault_a, fault_b, fault_c] AS features, label FROM (SELECT * FROM (SELECT run_id, uploaded_at, CAST(test_tag AS DOUBLE) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs WHERE test_tag IN ('0', '1')) WHERE NOT (supply_v IS NULL OR isnan(supply_v)) AND NOT (load_ma IS NULL OR isnan(load_ma)) AND NOT (temp_c IS NULL OR isnan(temp_c)) AND NOT (leak_sccm IS NULL OR isnan(leak_sccm)) AND NOT (vib_g IS NULL OR isnan(vib_g)) AND NOT (cycle_count IS NULL OR isnan(cycle_count)) AND NOT (retest_count IS NULL OR isnan(retest_count)) AND NOT (fault_a IS NULL OR isnan(fault_a)) AND NOT (fault_b IS NULL OR isnan(fault_b)) AND NOT (fault_c IS NULL OR isnan(fault_c)))) e, (SELECT avg(features[1]) AS m0, stddev_pop(features[1]) AS s0, avg(features[2]) AS m1, stddev_pop(features[2]) AS s1, avg(features[3]) AS m2, stddev_pop(features[3]) AS s2, avg(features[4]) AS m3, stddev_pop(features[4]) AS s3, avg(features[5]) AS m4, stddev_pop(features[5]) AS s4, avg(features[6]) AS m5, stddev_pop(features[6]) AS s5, avg(features[7]) AS m6, stddev_pop(features[7]) AS s6, avg(features[8]) AS m7, stddev_pop(features[8]) AS s7, avg(features[9]) AS m8, stddev_pop(features[9]) AS s8, avg(features[10]) AS m9, stddev_pop(features[10]) AS s9, count(*) AS n FROM (SELECT run_id, uploaded_at, (CASE WHEN (('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [supply_v, load_ma, temp_c, leak_sccm, vib_g, cycle_count, retest_count, fault_a, fault_b, fault_c] AS features, label FROM (SELECT * FROM (SELECT run_id, uploaded_at, CAST(test_tag AS DOUBLE) AS label, CAST(supply_v AS DOUBLE) AS supply_v, (CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END) AS load_ma, CAST(temp_c AS DOUBLE) AS temp_c, (CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END) AS leak_sccm, CAST(vib_g AS DOUBLE) AS vib_g, CAST(cycle_count AS DOUBLE) AS cycle_count, CAST(retest_count AS DOUBLE) AS retest_count, CAST(fault_a AS DOUBLE) AS fault_a, CAST(fault_b AS DOUBLE) AS fault_b, CAST(fault_c AS DOUBLE) AS fault_c FROM test_runs WHERE test_tag IN ('0', '1')) WHERE NOT (supply_v IS NULL OR isnan(supply_v)) AND NOT (load_ma IS NULL OR isnan(load_ma)) AND NOT (temp_c IS NULL OR isnan(temp_c)) AND NOT (leak_sccm IS NULL OR isnan(leak_sccm)) AND NOT (vib_g IS NULL OR isnan(vib_g)) AND NOT (cycle_count IS NULL OR isnan(cycle_count)) AND NOT (retest_count IS NULL OR isnan(retest_count)) AND NOT (fault_a IS NULL OR isnan(fault_a)) AND NOT (fault_b IS NULL OR isnan(fault_b)) AND NOT (fault_c IS NULL OR isnan(fault_c)))) WHERE part = 'train') st;
