-- Per payment method: attempts, failures, paying orders and recoveries after a failure.
WITH p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status, any_value(method) AS method,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN try_cast(any_value(payment_ts) AS TIMESTAMPTZ) END AS pt
  FROM payment_landing GROUP BY payment_id
), v AS (SELECT * FROM p WHERE pt IS NOT NULL),
po AS (
  SELECT method, order_id, min(pt) FILTER (WHERE status = 'SUCCESS') AS first_ok, min(pt) FILTER (WHERE status = 'FAILED') AS first_failed
  FROM v GROUP BY method, order_id
)
SELECT a.method, a.attempts, a.failed, b.orders, b.paid_orders, b.recovered_orders, CAST(a.failed AS DOUBLE) / a.attempts AS failure_rate
FROM (SELECT method, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed FROM v GROUP BY method) a
JOIN (SELECT method, count(*) AS orders, count(first_ok) AS paid_orders,
             count(*) FILTER (WHERE first_failed < first_ok) AS recovered_orders FROM po GROUP BY method) b
  ON a.method IS NOT DISTINCT FROM b.method
