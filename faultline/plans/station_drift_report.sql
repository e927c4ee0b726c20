-- station_drift_report: weekly means per station against the statistics of the training rows.
WITH cleaned AS (
  SELECT station_id, run_id, test_tag, CAST(date_trunc('week', tested_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
    CAST(supply_v AS DOUBLE) AS supply_v,
    CASE WHEN regexp_full_match((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN load_ma IS NULL OR load_ma = 'Null' THEN '0' ELSE load_ma END)) AS DOUBLE) END AS load_ma,
    CAST(temp_c AS DOUBLE) AS temp_c,
    CASE WHEN regexp_full_match((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim((CASE WHEN leak_sccm IS NULL OR leak_sccm = 'Null' THEN '0' ELSE leak_sccm END)) AS DOUBLE) END AS leak_sccm,
    CAST(vib_g AS DOUBLE) AS vib_g,
    CAST(cycle_count AS DOUBLE) AS cycle_count,
    CAST(retest_count AS DOUBLE) AS retest_count,
    CAST(fault_a AS DOUBLE) AS fault_a,
    CAST(fault_b AS DOUBLE) AS fault_b,
    CAST(fault_c AS DOUBLE) AS fault_c
  FROM test_runs
), fitted AS (
  SELECT
    avg(supply_v) AS supply_v_m, stddev_pop(supply_v) AS supply_v_s,
    avg(load_ma) AS load_ma_m, stddev_pop(load_ma) AS load_ma_s,
    avg(temp_c) AS temp_c_m, stddev_pop(temp_c) AS temp_c_s,
    avg(leak_sccm) AS leak_sccm_m, stddev_pop(leak_sccm) AS leak_sccm_s,
    avg(vib_g) AS vib_g_m, stddev_pop(vib_g) AS vib_g_s,
    avg(cycle_count) AS cycle_count_m, stddev_pop(cycle_count) AS cycle_count_s,
    avg(retest_count) AS retest_count_m, stddev_pop(retest_count) AS retest_count_s,
    avg(fault_a) AS fault_a_m, stddev_pop(fault_a) AS fault_a_s,
    avg(fault_b) AS fault_b_m, stddev_pop(fault_b) AS fault_b_s,
    avg(fault_c) AS fault_c_m, stddev_pop(fault_c) AS fault_c_s
  FROM cleaned
  WHERE test_tag IN ('0', '1') AND supply_v IS NOT NULL AND NOT isnan(supply_v) AND load_ma IS NOT NULL AND NOT isnan(load_ma) AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND leak_sccm IS NOT NULL AND NOT isnan(leak_sccm) AND vib_g IS NOT NULL AND NOT isnan(vib_g) AND cycle_count IS NOT NULL AND NOT isnan(cycle_count) AND retest_count IS NOT NULL AND NOT isnan(retest_count) AND fault_a IS NOT NULL AND NOT isnan(fault_a) AND fault_b IS NOT NULL AND NOT isnan(fault_b) AND fault_c IS NOT NULL AND NOT isnan(fault_c)
    AND ('0x' || substr(md5('6:' || CAST(run_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
)
  SELECT station_id, week_start, 'supply_v' AS feature, count(*) AS records, count(*) FILTER (supply_v IS NULL OR isnan(supply_v)) AS unusable, (avg(supply_v) FILTER (NOT isnan(supply_v)) - any_value(supply_v_m)) / nullif(any_value(supply_v_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'load_ma' AS feature, count(*) AS records, count(*) FILTER (load_ma IS NULL OR isnan(load_ma)) AS unusable, (avg(load_ma) FILTER (NOT isnan(load_ma)) - any_value(load_ma_m)) / nullif(any_value(load_ma_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'temp_c' AS feature, count(*) AS records, count(*) FILTER (temp_c IS NULL OR isnan(temp_c)) AS unusable, (avg(temp_c) FILTER (NOT isnan(temp_c)) - any_value(temp_c_m)) / nullif(any_value(temp_c_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'leak_sccm' AS feature, count(*) AS records, count(*) FILTER (leak_sccm IS NULL OR isnan(leak_sccm)) AS unusable, (avg(leak_sccm) FILTER (NOT isnan(leak_sccm)) - any_value(leak_sccm_m)) / nullif(any_value(leak_sccm_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'vib_g' AS feature, count(*) AS records, count(*) FILTER (vib_g IS NULL OR isnan(vib_g)) AS unusable, (avg(vib_g) FILTER (NOT isnan(vib_g)) - any_value(vib_g_m)) / nullif(any_value(vib_g_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'cycle_count' AS feature, count(*) AS records, count(*) FILTER (cycle_count IS NULL OR isnan(cycle_count)) AS unusable, (avg(cycle_count) FILTER (NOT isnan(cycle_count)) - any_value(cycle_count_m)) / nullif(any_value(cycle_count_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'retest_count' AS feature, count(*) AS records, count(*) FILTER (retest_count IS NULL OR isnan(retest_count)) AS unusable, (avg(retest_count) FILTER (NOT isnan(retest_count)) - any_value(retest_count_m)) / nullif(any_value(retest_count_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'fault_a' AS feature, count(*) AS records, count(*) FILTER (fault_a IS NULL OR isnan(fault_a)) AS unusable, (avg(fault_a) FILTER (NOT isnan(fault_a)) - any_value(fault_a_m)) / nullif(any_value(fault_a_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'fault_b' AS feature, count(*) AS records, count(*) FILTER (fault_b IS NULL OR isnan(fault_b)) AS unusable, (avg(fault_b) FILTER (NOT isnan(fault_b)) - any_value(fault_b_m)) / nullif(any_value(fault_b_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL
  UNION ALL SELECT station_id, week_start, 'fault_c' AS feature, count(*) AS records, count(*) FILTER (fault_c IS NULL OR isnan(fault_c)) AS unusable, (avg(fault_c) FILTER (NOT isnan(fault_c)) - any_value(fault_c_m)) / nullif(any_value(fault_c_s), 0) AS shift FROM cleaned, fitted GROUP BY ALL;
