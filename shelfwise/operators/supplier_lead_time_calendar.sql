SELECT (p.order_date + coalesce(l.lead, 7)::INT)::DATE AS expected_date, p.supplier_id, p.sku_id, p.order_date, p.order_id, p.quantity,
       p.status, coalesce(l.lead, 7)::INT AS lead_time_days
FROM placed_orders p
LEFT JOIN (SELECT sku_id, supplier_id, max(lead_time_days) AS lead FROM product_supplier GROUP BY ALL) l
  ON l.sku_id = p.sku_id AND l.supplier_id = p.supplier_id
