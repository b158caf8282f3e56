-- Hourly (at +05:30) revenue, units and orders by outlet region and menu category.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), l AS (
  SELECT o.order_id, o.store_id, date_trunc('hour', o.t + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE AS hour_start,
         u.x.item_id AS item_id, u.x.qty AS qty, CAST(u.x.qty AS DECIMAL(38,0)) * u.x.unit_price AS amt
  FROM o, LATERAL (SELECT unnest(o.items) AS x) u WHERE o.t IS NOT NULL
)
SELECT l.hour_start, s.region, m.category, CAST(sum(l.amt) AS DECIMAL(38,2)) AS revenue, CAST(sum(l.qty) AS BIGINT) AS units,
       count(DISTINCT l.order_id) AS orders
FROM l LEFT JOIN outlets s ON s.store_id = l.store_id LEFT JOIN menu m ON m.item_id = l.item_id
GROUP BY 1, 2, 3
