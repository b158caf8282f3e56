-- Every 2-minute window, sliding by 30 seconds, that each order's first copy falls in.
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM order_landing) WHERE rn = 1
), v AS (
  SELECT order_id, CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                        THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t FROM f
)
SELECT order_id, t AS event_time, time_bucket(INTERVAL 30 SECOND, t) - k * INTERVAL 30 SECOND AS window_start,
       time_bucket(INTERVAL 30 SECOND, t) - k * INTERVAL 30 SECOND + INTERVAL 2 MINUTE AS window_end
FROM v, (SELECT unnest([0, 1, 2, 3]) AS k) ks WHERE t IS NOT NULL
