-- split_specimens: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT specimen_id, species, (CASE WHEN (('0x' || substr(md5('6:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part FROM specimens;
