-- Attempts and failure share per method per 5-minute window.
WITH p AS (
  SELECT payment_id, any_value(status) AS status, any_value(method) AS method,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
)
SELECT time_bucket(INTERVAL 5 MINUTE, pt) AS window_start, time_bucket(INTERVAL 5 MINUTE, pt) + INTERVAL 5 MINUTE AS window_end, method,
       count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_share
FROM p WHERE pt IS NOT NULL GROUP BY 1, 2, 3
