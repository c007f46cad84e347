-- product_profile: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT CAST(count(*) AS BIGINT) AS products, CAST(count(DISTINCT category) AS BIGINT) AS categories,
       avg(CAST(unit_price AS DOUBLE)) AS mean_price, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_prices
FROM products
