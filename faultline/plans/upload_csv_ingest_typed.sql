-- upload_csv_ingest_typed: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT upload_id, line_no, (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[1], '')) AS INTEGER) END) AS test_tag, (CASE WHEN regexp_full_match(NULLIF(f[2], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[2], '')) AS DOUBLE) END) AS supply_v, (CASE WHEN regexp_full_match(NULLIF(f[3], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[3], '')) AS DOUBLE) END) AS load_ma, (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[4], '')) AS DOUBLE) END) AS temp_c, (CASE WHEN regexp_full_match(NULLIF(f[5], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[5], '')) AS DOUBLE) END) AS leak_sccm, (CASE WHEN regexp_full_match(NULLIF(f[6], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[6], '')) AS DOUBLE) END) AS vib_g, (CASE WHEN regexp_full_match(NULLIF(f[7], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[7], '')) AS INTEGER) END) AS cycle_count, (CASE WHEN regexp_full_match(NULLIF(f[8], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[8], '')) AS INTEGER) END) AS retest_count, (CASE WHEN regexp_full_match(NULLIF(f[9], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[9], '')) AS INTEGER) END) AS fault_a, (CASE WHEN regexp_full_match(NULLIF(f[10], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[10], '')) AS INTEGER) END) AS fault_b, (CASE WHEN regexp_full_match(NULLIF(f[11], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[11], '')) AS INTEGER) END) AS fault_c FROM (SELECT upload_id, line_no, string_split(text, ',') AS f FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'data' AND upload_id IN (SELECT upload_id FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'header' AND text = '"Test_Tag (0-OK, 1-Fail)",supply_v,load_ma,temp_c,leak_sccm,vib_g,cycle_count,retest_count,fault_a,fault_b,fault_c'));
