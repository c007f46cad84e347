-- Units, value and orders for every grouping of store, category and date.
SELECT store_id, category, order_date, grouping(store_id) = 1 AS all_stores, grouping(category) = 1 AS all_categories, grouping(order_date) = 1 AS all_dates,
       sum(coalesce(quantity, 0))::BIGINT AS units, sum(coalesce(quantity * unit_price, 0))::DECIMAL(31,2) AS sales, count(DISTINCT order_id) AS orders
FROM store_orders JOIN products USING (sku_id)
GROUP BY CUBE (store_id, category, order_date) HAVING count(*) > 0
