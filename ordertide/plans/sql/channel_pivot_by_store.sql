-- Orders per outlet split by channel.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(channel) AS channel,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
)
SELECT store_id,
       count(*) FILTER (WHERE channel = 'DINE_IN') AS dine_in,
       count(*) FILTER (WHERE channel = 'TAKEAWAY') AS takeaway,
       count(*) FILTER (WHERE channel = 'DELIVERY') AS delivery,
       count(*) FILTER (WHERE channel = 'DRIVE_THRU') AS drive_thru,
       count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('DINE_IN', 'TAKEAWAY', 'DELIVERY', 'DRIVE_THRU')) AS other,
       count(*) AS total
FROM o WHERE t IS NOT NULL GROUP BY store_id
