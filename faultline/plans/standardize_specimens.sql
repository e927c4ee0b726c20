-- standardize_specimens: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT specimen_id, part, features, class FROM (SELECT r.specimen_id, r.part, [CASE WHEN s0 = 0 THEN 0.0 ELSE (r.raw[1] - m0) / s0 END, CASE WHEN s1 = 0 THEN 0.0 ELSE (r.raw[2] - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE (r.raw[3] - m2) / s2 END, CASE WHEN s3 = 0 THEN 0.0 ELSE (r.raw[4] - m3) / s3 END] AS features, r.class, r.species, r.petal_length FROM (SELECT s.specimen_id, s.species, (CASE WHEN (('0x' || substr(md5('6:' || CAST(s.specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [s.sepal_length, s.sepal_width, s.petal_length, s.petal_width] AS raw, CAST(d.idx AS DOUBLE) AS class, s.petal_length FROM specimens s LEFT JOIN (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT species AS value, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)) d ON s.species = d.value WHERE NOT (s.sepal_length IS NULL OR isnan(s.sepal_length)) AND NOT (s.sepal_width IS NULL OR isnan(s.sepal_width)) AND NOT (s.petal_length IS NULL OR isnan(s.petal_length)) AND NOT (s.petal_width IS NULL OR isnan(s.petal_width))) r, (SELECT avg(raw[1]) AS m0, stddev_pop(raw[1]) AS s0, avg(raw[2]) AS m1, stddev_pop(raw[2]) AS s1, avg(raw[3]) AS m2, stddev_pop(raw[3]) AS s2, avg(raw[4]) AS m3, stddev_pop(raw[4]) AS s3 FROM (SELECT s.specimen_id, s.species, (CASE WHEN (('0x' || substr(md5('6:' || CAST(s.specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END) AS part, [s.sepal_length, s.sepal_width, s.petal_length, s.petal_width] AS raw, CAST(d.idx AS DOUBLE) AS class, s.petal_length FROM specimens s LEFT JOIN (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT species AS value, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)) d ON s.species = d.value WHERE NOT (s.sepal_length IS NULL OR isnan(s.sepal_length)) AND NOT (s.sepal_width IS NULL OR isnan(s.sepal_width)) AND NOT (s.petal_length IS NULL OR isnan(s.petal_length)) AND NOT (s.petal_width IS NULL OR isnan(s.petal_width))) WHERE part = 'train') st);
