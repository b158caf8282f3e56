-- Item 5-minute windows whose units exceed three times the mean of the six windows before.
WITH o AS (
  SELECT order_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), w AS (
  SELECT u.x.item_id AS item_id, time_bucket(INTERVAL 5 MINUTE, o.t) AS window_start, CAST(sum(u.x.qty) AS BIGINT) AS units
  FROM o, LATERAL (SELECT unnest(o.items) AS x) u WHERE o.t IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT a.item_id, a.window_start, a.units,
         coalesce((SELECT sum(p.units) FROM w p WHERE p.item_id IS NOT DISTINCT FROM a.item_id
                   AND p.window_start >= a.window_start - INTERVAL 30 MINUTE AND p.window_start <= a.window_start - INTERVAL 5 MINUTE), 0) / 6.0 AS baseline
  FROM w a
)
SELECT item_id, window_start, units, CAST(baseline AS DOUBLE) AS baseline, CASE WHEN baseline <> 0 THEN units / baseline END AS ratio
FROM b WHERE units >= 10 AND units > 3 * baseline
