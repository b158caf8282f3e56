WITH runs AS (
  SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED' AND started_at IS NOT NULL
), orders AS (
  SELECT o.store_id, o.items, r.started_at,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs r ON o.uploaded_at <= r.started_at
  WHERE len(items) > 0
  QUALIFY t IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
), lines AS (
  SELECT store_id, started_at, t, unnest(items) AS i FROM orders
), enriched AS (
  SELECT date_trunc('hour', t + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE AS hour_start, m.category, i.qty, i.qty * i.unit_price AS amount, s.store_id AS known, s.added_at
  FROM lines l
  LEFT JOIN outlets s ON s.store_id = l.store_id AND (s.added_at IS NULL OR s.added_at <= l.started_at)
  LEFT JOIN menu m ON m.item_id = l.i.item_id
)
SELECT hour_start, category, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum(amount) FILTER (added_at IS NOT NULL), 0)::DECIMAL(38, 2) AS added_revenue,
       coalesce(sum(amount) FILTER (known IS NULL), 0)::DECIMAL(38, 2) AS unmatched_revenue
FROM enriched GROUP BY hour_start, category
