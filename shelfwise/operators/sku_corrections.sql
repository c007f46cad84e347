-- The nearest product id of every order line id that no product has, all compared with all.
WITH unknown AS (
  SELECT sku_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units FROM store_orders
  WHERE sku_id <> '' AND sku_id NOT IN (SELECT sku_id FROM products) GROUP BY sku_id
), compared AS (
  SELECT u.sku_id, p.sku_id AS product, levenshtein(upper(trim(u.sku_id, ' ')), upper(trim(p.sku_id, ' '))) AS distance FROM unknown u, products p
), nearest AS (
  SELECT sku_id, distance, count(*) AS candidates, min(product) AS product FROM compared c
  WHERE distance <= 2 AND distance = (SELECT min(distance) FROM compared d WHERE d.sku_id = c.sku_id) GROUP BY ALL
)
SELECT u.sku_id, distance::INTEGER AS distance, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN product END AS suggestion, lines, units
FROM unknown u LEFT JOIN nearest n USING (sku_id)
