-- top_skus_by_store: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH totals AS (
  SELECT store_id, sku_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM store_orders
  WHERE order_date = DATE '2025-12-02' AND sku_id IS NOT NULL AND sku_id <> ''
  GROUP BY store_id, sku_id
),
ranked AS (
  SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY total_quantity DESC NULLS LAST, sku_id) AS INTEGER) AS rank,
         sku_id, total_quantity
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 10
