-- index_product_codes: reference result in DuckDB SQL over the raw tables, registered as views by name.
SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows FROM (SELECT product_code AS value, count(*) AS rows FROM test_runs WHERE product_code IS NOT NULL GROUP BY 1);
