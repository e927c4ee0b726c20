-- text_to_vector: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT dump_id, run_ref, (CASE WHEN features_text IS NULL THEN NULL WHEN regexp_matches(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$') THEN list_transform(range(TRY_CAST(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 1) AS INTEGER)), lambda i: coalesce(((CASE WHEN regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 3) = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform(string_split(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 3), ','), lambda f: (CASE WHEN f = '' OR lower(trim(f)) = 'null' THEN NULL ELSE (CASE WHEN regexp_full_match(f, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(f) AS DOUBLE) END) END)) END))[list_position((CASE WHEN regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 2) = '' THEN CAST([] AS INTEGER[]) ELSE list_transform(string_split(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 2), ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) END), CAST(i AS INTEGER))], 0.0)) WHEN starts_with(trim(features_text), '[') AND ends_with(trim(features_text), ']') THEN (CASE WHEN replace(replace(trim(features_text), '[', ''), ']', '') = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform(string_split(replace(replace(trim(features_text), '[', ''), ']', ''), ','), lambda f: (CASE WHEN f = '' OR lower(trim(f)) = 'null' THEN NULL ELSE (CASE WHEN regexp_full_match(f, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(f) AS DOUBLE) END) END)) END) END) AS values FROM vector_dumps;
