-- run_history_features: a station's runs and fails of the week before each test, as known when it began.
WITH records AS (
  SELECT DISTINCT run_id, uploaded_at, station_id, test_tag, tested_at FROM test_runs
), versions AS (
  SELECT *, lead(uploaded_at) OVER (PARTITION BY run_id ORDER BY uploaded_at) AS corrected_at FROM records
)
SELECT a.run_id, a.uploaded_at, count(b.run_id) AS known_runs,
  count(b.run_id) FILTER (b.test_tag = '1') AS known_fails,
  count(b.run_id) FILTER (b.test_tag = '1') / nullif(count(b.run_id), 0) AS fail_share
FROM records a LEFT JOIN versions b
  ON b.station_id = a.station_id AND b.run_id <> a.run_id AND b.test_tag IN ('0', '1')
  AND b.uploaded_at < a.tested_at AND coalesce(b.corrected_at >= a.tested_at, true)
  AND b.tested_at < a.tested_at AND b.tested_at >= a.tested_at - INTERVAL 168 HOUR
GROUP BY a.run_id, a.uploaded_at;
