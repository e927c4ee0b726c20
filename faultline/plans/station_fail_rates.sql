-- station_fail_rates: each station's fail share beside that of the product's other stations.
WITH cleaned AS (
  SELECT station_id, product_code, test_tag,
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
  FROM test_runs WHERE test_tag IN ('0', '1')
), usable AS (
  SELECT * FROM cleaned WHERE supply_v IS NOT NULL AND NOT isnan(supply_v) AND load_ma IS NOT NULL AND NOT isnan(load_ma) AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND leak_sccm IS NOT NULL AND NOT isnan(leak_sccm) AND vib_g IS NOT NULL AND NOT isnan(vib_g) AND cycle_count IS NOT NULL AND NOT isnan(cycle_count) AND retest_count IS NOT NULL AND NOT isnan(retest_count) AND fault_a IS NOT NULL AND NOT isnan(fault_a) AND fault_b IS NOT NULL AND NOT isnan(fault_b) AND fault_c IS NOT NULL AND NOT isnan(fault_c)
), own AS (
  SELECT station_id, product_code, count(*) AS n, count(*) FILTER (test_tag = '1') AS f FROM usable GROUP BY ALL
)
SELECT a.station_id, a.product_code, a.n AS usable_records, a.f AS fails, a.f / a.n AS fail_share,
  (SELECT sum(b.f) / sum(b.n) FROM own b WHERE b.product_code IS NOT DISTINCT FROM a.product_code AND b.station_id <> a.station_id) AS rest_share
FROM own a;
