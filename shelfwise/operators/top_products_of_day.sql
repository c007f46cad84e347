-- top_products_of_day: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT o.sku_id, p.product_name, CAST(sum(o.quantity) AS BIGINT) AS total_vendu
FROM store_orders o JOIN products p ON p.sku_id = o.sku_id
WHERE o.order_date = DATE '2025-12-02' AND o.sku_id IS NOT NULL
GROUP BY o.sku_id, p.product_name
ORDER BY total_vendu DESC NULLS LAST, o.sku_id
LIMIT 10
