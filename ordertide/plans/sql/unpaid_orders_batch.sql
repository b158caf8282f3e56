-- Orders with no successful payment in [t, t + 15 min] over the whole data.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(order_total) AS order_total,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
), v AS (SELECT * FROM o WHERE t IS NOT NULL), vp AS (SELECT * FROM p WHERE pt IS NOT NULL)
SELECT v.order_id, v.store_id, v.t AS order_time, v.order_total,
       count(vp.payment_id) FILTER (WHERE vp.status = 'FAILED') AS failed_attempts,
       CAST(floor(epoch_us(min(vp.pt) FILTER (WHERE vp.status = 'SUCCESS')) / 1000.0 - epoch_us(v.t) / 1000.0) AS BIGINT) AS first_success_ms
FROM v LEFT JOIN vp ON vp.order_id = v.order_id
GROUP BY v.order_id, v.store_id, v.t, v.order_total
HAVING count(*) FILTER (WHERE vp.status = 'SUCCESS' AND vp.pt >= v.t AND vp.pt <= v.t + INTERVAL 15 MINUTE) = 0
