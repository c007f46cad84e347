-- pack_size_distribution: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT pack_size, CAST(count(*) AS BIGINT) AS products
FROM products WHERE pack_size IS NOT NULL GROUP BY pack_size
