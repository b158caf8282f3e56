-- Orders and revenue per channel per 15-minute window, one copy per order.
WITH o AS (
  SELECT order_id, any_value(channel) AS channel, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), r AS (
  SELECT o.order_id, o.channel, o.t,
         (SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(o.items) AS x) AS q(x)) AS rev
  FROM o WHERE o.t IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTE, t) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, t) + INTERVAL 15 MINUTE AS window_end,
       channel, count(*) AS orders, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(rev) AS DOUBLE) / count(*) AS avg_ticket
FROM r GROUP BY 1, 2, 3
