-- Per outlet: nearest-rank median and 90th percentile and the maximum of the time to first successful payment.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
), d AS (
  SELECT o.order_id, o.store_id, (epoch_us(min(p.pt)) - epoch_us(o.t)) / 1000 AS ms
  FROM o JOIN p ON p.order_id = o.order_id
  WHERE o.t IS NOT NULL AND p.status = 'SUCCESS' AND p.pt IS NOT NULL AND p.pt >= o.t
  GROUP BY o.order_id, o.store_id, o.t
), r AS (
  SELECT store_id, ms, row_number() OVER (PARTITION BY store_id ORDER BY ms) AS rn, count(*) OVER (PARTITION BY store_id) AS n FROM d
)
SELECT store_id, n AS paid_orders,
       min(ms) FILTER (WHERE rn >= ceil(0.5 * n)) / 1000.0 AS p50_s,
       min(ms) FILTER (WHERE rn >= ceil(0.9 * n)) / 1000.0 AS p90_s,
       max(ms) / 1000.0 AS max_s
FROM r GROUP BY store_id, n
