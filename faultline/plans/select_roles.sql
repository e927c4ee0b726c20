-- select_roles: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT position, name, CASE WHEN position = 0 THEN 'label' ELSE 'feature' END AS role FROM (SELECT CAST(pos AS INTEGER) AS position, min(name) AS name FROM (SELECT unnest(list_concat([regexp_extract(text, '^"([^"]*)"', 1)], string_split(regexp_replace(text, '^"[^"]*",', ''), ','))) AS name, unnest(range(1 + len(string_split(regexp_replace(text, '^"[^"]*",', ''), ',')))) AS pos FROM (SELECT upload_id, station_id, file_name, line_no, text, CASE WHEN line_no = 0 THEN 'header' WHEN text = '' THEN 'empty' WHEN len(string_split(text, ',')) = 11 THEN 'data' ELSE 'broken' END AS kind FROM (SELECT upload_id, station_id, file_name, line_no, CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') ELSE regexp_replace(line, '\r$', '') END AS text FROM (SELECT DISTINCT * FROM upload_lines))) WHERE kind = 'header') GROUP BY 1);
