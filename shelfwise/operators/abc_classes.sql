-- SKUs by descending value sold, classed by the share of the value before them.
WITH valued AS (
  SELECT p.sku_id, sum(o.quantity)::BIGINT AS units, (sum(o.quantity)::BIGINT * any_value(p.unit_price))::DECIMAL(31,2) AS value
  FROM (SELECT *, row_number() OVER () AS rowid_no FROM products) p JOIN store_orders o USING (sku_id) GROUP BY p.sku_id, p.rowid_no
), ranked AS (
  SELECT *, sum(value) OVER (ORDER BY value DESC, sku_id ROWS UNBOUNDED PRECEDING) - value AS value_before, sum(value) OVER () AS total FROM valued WHERE value > 0
)
SELECT sku_id, units, value, value_before::DECIMAL(38,2) AS value_before,
       CASE WHEN 100 * value_before < 80 * total THEN 'A' WHEN 100 * value_before < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
