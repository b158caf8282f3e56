-- Orders whose till total is missing or differs from the sum of their lines.
WITH o AS (
  SELECT order_id, any_value(order_total) AS order_total, any_value(items) AS items FROM order_landing GROUP BY order_id
), t AS (
  SELECT order_id, order_total,
         CAST(coalesce((SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(o.items) AS x) AS q(x)), 0) AS DECIMAL(38,2)) AS lines_total
  FROM o
)
SELECT order_id, order_total, lines_total, CAST(order_total - lines_total AS DECIMAL(38,2)) AS difference
FROM t WHERE order_total IS NULL OR order_total <> lines_total
