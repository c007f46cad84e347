-- Order lines above ten times the median quantity of their SKU.
WITH lines AS (SELECT * FROM store_orders WHERE sku_id <> '' AND quantity > 0),
usual AS (SELECT sku_id, median(quantity)::DOUBLE AS usual_quantity FROM lines GROUP BY sku_id)
SELECT order_id, store_id, sku_id, order_date, quantity, usual_quantity FROM lines JOIN usual USING (sku_id) WHERE quantity > 10 * usual_quantity
