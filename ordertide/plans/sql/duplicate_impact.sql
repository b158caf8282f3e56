-- Records against distinct orders per 1-minute window.
WITH r AS (
  SELECT order_id, CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                        THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing
)
SELECT time_bucket(INTERVAL 1 MINUTE, t) AS window_start, time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS records, count(DISTINCT order_id) AS distinct_orders, count(*) - count(DISTINCT order_id) AS duplicates
FROM r WHERE t IS NOT NULL GROUP BY 1, 2
