-- upload_schema_inference: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH k AS (SELECT coalesce(bool_and(CASE WHEN NULLIF(f[1], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[1], '')) AS INTEGER) END) IS NOT NULL END), true) AS i0, coalesce(bool_and(CASE WHEN NULLIF(f[1], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[1], '')) AS BIGINT) END) IS NOT NULL END), true) AS l0, coalesce(bool_and(CASE WHEN NULLIF(f[1], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[1], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d0, count(*) FILTER (WHERE f[1] = '') AS e0, coalesce(bool_and(CASE WHEN NULLIF(f[2], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[2], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[2], '')) AS INTEGER) END) IS NOT NULL END), true) AS i1, coalesce(bool_and(CASE WHEN NULLIF(f[2], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[2], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[2], '')) AS BIGINT) END) IS NOT NULL END), true) AS l1, coalesce(bool_and(CASE WHEN NULLIF(f[2], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[2], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[2], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d1, count(*) FILTER (WHERE f[2] = '') AS e1, coalesce(bool_and(CASE WHEN NULLIF(f[3], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[3], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[3], '')) AS INTEGER) END) IS NOT NULL END), true) AS i2, coalesce(bool_and(CASE WHEN NULLIF(f[3], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[3], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[3], '')) AS BIGINT) END) IS NOT NULL END), true) AS l2, coalesce(bool_and(CASE WHEN NULLIF(f[3], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[3], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[3], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d2, count(*) FILTER (WHERE f[3] = '') AS e2, coalesce(bool_and(CASE WHEN NULLIF(f[4], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[4], '')) AS INTEGER) END) IS NOT NULL END), true) AS i3, coalesce(bool_and(CASE WHEN NULLIF(f[4], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[4], '')) AS BIGINT) END) IS NOT NULL END), true) AS l3, coalesce(bool_and(CASE WHEN NULLIF(f[4], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[4], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d3, count(*) FILTER (WHERE f[4] = '') AS e3, coalesce(bool_and(CASE WHEN NULLIF(f[5], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[5], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[5], '')) AS INTEGER) END) IS NOT NULL END), true) AS i4, coalesce(bool_and(CASE WHEN NULLIF(f[5], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[5], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[5], '')) AS BIGINT) END) IS NOT NULL END), true) AS l4, coalesce(bool_and(CASE WHEN NULLIF(f[5], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[5], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[5], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d4, count(*) FILTER (WHERE f[5] = '') AS e4, coalesce(bool_and(CASE WHEN NULLIF(f[6], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[6], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[6], '')) AS INTEGER) END) IS NOT NULL END), true) AS i5, coalesce(bool_and(CASE WHEN NULLIF(f[6], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[6], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[6], '')) AS BIGINT) END) IS NOT NULL END), true) AS l5, coalesce(bool_and(CASE WHEN NULLIF(f[6], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[6], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[6], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d5, count(*) FILTER (WHERE f[6] = '') AS e5, coalesce(bool_and(CASE WHEN NULLIF(f[7], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[7], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[7], '')) AS INTEGER) END) IS NOT NULL END), true) AS i6, coalesce(bool_and(CASE WHEN NULLIF(f[7], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[7], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[7], '')) AS BIGINT) END) IS NOT NULL END), true) AS l6, coalesce(bool_and(CASE WHEN NULLIF(f[7], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[7], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[7], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d6, count(*) FILTER (WHERE f[7] = '') AS e6, coalesce(bool_and(CASE WHEN NULLIF(f[8], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[8], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[8], '')) AS INTEGER) END) IS NOT NULL END), true) AS i7, coalesce(bool_and(CASE WHEN NULLIF(f[8], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[8], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[8], '')) AS BIGINT) END) IS NOT NULL END), true) AS l7, coalesce(bool_and(CASE WHEN NULLIF(f[8], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[8], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[8], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d7, count(*) FILTER (WHERE f[8] = '') AS e7, coalesce(bool_and(CASE WHEN NULLIF(f[9], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[9], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[9], '')) AS INTEGER) END) IS NOT NULL END), true) AS i8, coalesce(bool_and(CASE WHEN NULLIF(f[9], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[9], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[9], '')) AS BIGINT) END) IS NOT NULL END), true) AS l8, coalesce(bool_and(CASE WHEN NULLIF(f[9], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[9], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[9], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d8, count(*) FILTER (WHERE f[9] = '') AS e8, coalesce(bool_and(CASE WHEN NULLIF(f[10], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[10], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[10], '')) AS INTEGER) END) IS NOT NULL END), true) AS i9, coalesce(bool_and(CASE WHEN NULLIF(f[10], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[10], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[10], '')) AS BIGINT) END) IS NOT NULL END), true) AS l9, coalesce(bool_and(CASE WHEN NULLIF(f[10], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[10], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[10], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d9, count(*) FILTER (WHERE f[10] = '') AS e9, coalesce(bool_and(CASE WHEN NULLIF(f[11], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[11], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[11], '')) AS INTEGER) END) IS NOT NULL END), true) AS i10, coalesce(bool_and(CASE WHEN NULLIF(f[11], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[11], ''), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(NULLIF(f[11], '')) AS BIGINT) END) IS NOT NULL END), true) AS l10, coalesce(bool_and(CASE WHEN NULLIF(f[11], '') IS NOT NULL THEN (CASE WHEN regexp_full_match(NULLIF(f[11], ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(NULLIF(f[11], '')) AS DOUBLE) END) IS NOT NULL END), true) AS d10, count(*) FILTER (WHERE f[11] = '') AS e10, count(*) AS n FROM (SELECT upload_id, line_no, string_split(text, ',') AS f FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'data' AND upload_id IN (SELECT upload_id FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'header' AND text = '"Test_Tag (0-OK, 1-Fail)",supply_v,load_ma,temp_c,leak_sccm,vib_g,cycle_count,retest_count,fault_a,fault_b,fault_c'))), h AS (SELECT CAST(pos AS INTEGER) AS position, min(name) AS name FROM (SELECT unnest(list_concat([regexp_extract(text, '^"([^"]*)"', 1)], string_split(regexp_replace(text, '^"[^"]*",', ''), ','))) AS name, unnest(range(1 + len(string_split(regexp_replace(text, '^"[^"]*",', ''), ',')))) AS pos FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'header') GROUP BY 1) SELECT 0 AS position, (SELECT name FROM h WHERE position = 0) AS name, CASE WHEN i0 THEN 'int' WHEN l0 THEN 'bigint' WHEN d0 THEN 'double' ELSE 'string' END AS inferred_type, e0 AS empty_fields, n AS rows FROM k UNION ALL SELECT 1 AS position, (SELECT name FROM h WHERE position = 1) AS name, CASE WHEN i1 THEN 'int' WHEN l1 THEN 'bigint' WHEN d1 THEN 'double' ELSE 'string' END AS inferred_type, e1 AS empty_fields, n AS rows FROM k UNION ALL SELECT 2 AS position, (SELECT name FROM h WHERE position = 2) AS name, CASE WHEN i2 THEN 'int' WHEN l2 THEN 'bigint' WHEN d2 THEN 'double' ELSE 'string' END AS inferred_type, e2 AS empty_fields, n AS rows FROM k UNION ALL SELECT 3 AS position, (SELECT name FROM h WHERE position = 3) AS name, CASE WHEN i3 THEN 'int' WHEN l3 THEN 'bigint' WHEN d3 THEN 'double' ELSE 'string' END AS inferred_type, e3 AS empty_fields, n AS rows FROM k UNION ALL SELECT 4 AS position, (SELECT name FROM h WHERE position = 4) AS name, CASE WHEN i4 THEN 'int' WHEN l4 THEN 'bigint' WHEN d4 THEN 'double' ELSE 'string' END AS inferred_type, e4 AS empty_fields, n AS rows FROM k UNION ALL SELECT 5 AS position, (SELECT name FROM h WHERE position = 5) AS name, CASE WHEN i5 THEN 'int' WHEN l5 THEN 'bigint' WHEN d5 THEN 'double' ELSE 'string' END AS inferred_type, e5 AS empty_fields, n AS rows FROM k UNION ALL SELECT 6 AS position, (SELECT name FROM h WHERE position = 6) AS name, CASE WHEN i6 THEN 'int' WHEN l6 THEN 'bigint' WHEN d6 THEN 'double' ELSE 'string' END AS inferred_type, e6 AS empty_fields, n AS rows FROM k UNION ALL SELECT 7 AS position, (SELECT name FROM h WHERE position = 7) AS name, CASE WHEN i7 THEN 'int' WHEN l7 THEN 'bigint' WHEN d7 THEN 'double' ELSE 'string' END AS inferred_type, e7 AS empty_fields, n AS rows FROM k UNION ALL SELECT 8 AS position, (SELECT name FROM h WHERE position = 8) AS name, CASE WHEN i8 THEN 'int' WHEN l8 THEN 'bigint' WHEN d8 THEN 'double' ELSE 'string' END AS inferred_type, e8 AS empty_fields, n AS rows FROM k UNION ALL SELECT 9 AS position, (SELECT name FROM h WHERE position = 9) AS name, CASE WHEN i9 THEN 'int' WHEN l9 THEN 'bigint' WHEN d9 THEN 'double' ELSE 'string' END AS inferred_type, e9 AS empty_fields, n AS rows FROM k UNION ALL SELECT 10 AS position, (SELECT name FROM h WHERE position = 10) AS name, CASE WHEN i10 THEN 'int' WHEN l10 THEN 'bigint' WHEN d10 THEN 'double' ELSE 'string' END AS inferred_type, e10 AS empty_fields, n AS rows FROM k;
