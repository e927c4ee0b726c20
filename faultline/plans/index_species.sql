-- index_species: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH d AS (SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT species AS value, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)) SELECT s.specimen_id, s.species, CAST(d.idx AS DOUBLE) AS class FROM specimens s LEFT JOIN d ON s.species = d.value;
