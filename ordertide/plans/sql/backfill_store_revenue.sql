-- 1-minute outlet revenue over distinct orders with lines, with nothing dropped as late.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), l AS (
  SELECT o.order_id, o.store_id, o.t, u.x.qty AS qty, CAST(u.x.qty AS DECIMAL(38,0)) * u.x.unit_price AS amt
  FROM o, LATERAL (SELECT unnest(o.items) AS x) u WHERE o.t IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 MINUTE, t) AS window_start, time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE AS window_end, store_id,
       CAST(sum(amt) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS order_count, CAST(sum(qty) AS BIGINT) AS units
FROM l GROUP BY 1, 2, 3
