-- Orders with three or more failed attempts within 10 minutes, one alert each.
WITH p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
), f AS (SELECT * FROM p WHERE status = 'FAILED' AND pt IS NOT NULL),
c AS (
  SELECT a.order_id, a.pt, (SELECT count(*) FROM f b WHERE b.order_id = a.order_id AND b.pt >= a.pt - INTERVAL 10 MINUTE AND b.pt <= a.pt) AS in_span
  FROM f a
), al AS (SELECT order_id, min(pt) AS alert_time FROM c WHERE in_span >= 3 GROUP BY order_id)
SELECT al.order_id, al.alert_time,
       (SELECT count(*) FROM f b WHERE b.order_id = al.order_id AND b.pt >= al.alert_time - INTERVAL 10 MINUTE AND b.pt <= al.alert_time) AS failures_in_span,
       (SELECT count(*) FROM f b WHERE b.order_id = al.order_id) AS total_failures
FROM al
