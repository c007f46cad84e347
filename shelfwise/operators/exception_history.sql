WITH dates AS (
  SELECT date FROM stored_exceptions WHERE date IS NOT NULL
  UNION SELECT calculation_date FROM demand_history WHERE calculation_date IS NOT NULL
), types AS (
  SELECT DISTINCT exception_type FROM stored_exceptions WHERE exception_type IS NOT NULL
), found AS (
  SELECT date, exception_type, count(*) AS exceptions, count(DISTINCT sku_id) AS skus FROM stored_exceptions GROUP BY ALL
), audited AS (
  SELECT calculation_date AS date, count(DISTINCT sku_id) AS audited_skus FROM demand_history GROUP BY ALL
), filled AS (
  SELECT d.date, t.exception_type, coalesce(f.exceptions, 0) AS exceptions, coalesce(f.skus, 0) AS skus,
         coalesce(a.audited_skus, 0) AS audited_skus
  FROM dates d CROSS JOIN types t
  LEFT JOIN found f ON f.date = d.date AND f.exception_type = t.exception_type
  LEFT JOIN audited a ON a.date = d.date
)
SELECT *, skus / nullif(audited_skus, 0)::DOUBLE AS share,
       exceptions - lag(exceptions) OVER (PARTITION BY exception_type ORDER BY date) AS change
FROM filled
