-- Pairs of SKUs in five or more common orders, more often than by chance.
WITH held AS (SELECT DISTINCT order_id, sku_id FROM store_orders WHERE quantity > 0 AND sku_id <> ''),
counts AS (SELECT sku_id, count(*) AS orders FROM held GROUP BY sku_id),
total AS (SELECT count(DISTINCT order_id) AS total FROM held),
pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL HAVING count(*) >= 5)
SELECT sku_a, sku_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b, (pair_orders * total)::DOUBLE / (a.orders * b.orders)::DOUBLE AS lift
FROM pairs JOIN counts a ON a.sku_id = sku_a JOIN counts b ON b.sku_id = sku_b, total WHERE pair_orders * total > a.orders * b.orders
