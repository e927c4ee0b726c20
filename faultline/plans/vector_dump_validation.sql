-- vector_dump_validation: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT kind, count(*) AS dumps, count(*) FILTER (WHERE label_text IN ('[0.0]', '[1.0]')) AS labelled, CAST(max(width) AS INTEGER) AS width FROM (SELECT label_text, CASE WHEN features_text IS NULL THEN 'missing' WHEN regexp_matches(features_text, '^\((\d+),\[(\d+(,\d+)*)?\],\[([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?(,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)*)?\]\)$') THEN 'sparse' WHEN regexp_matches(features_text, '^\[[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?(,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)*\]$') THEN 'dense' ELSE 'malformed' END AS kind, CASE WHEN regexp_matches(features_text, '^\((\d+),\[(\d+(,\d+)*)?\],\[([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?(,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)*)?\]\)$') THEN TRY_CAST(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 1) AS INTEGER) WHEN regexp_matches(features_text, '^\[[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?(,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)*\]$') THEN len(string_split(features_text, ',')) END AS width FROM vector_dumps) GROUP BY kind;
