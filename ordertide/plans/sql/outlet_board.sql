WITH runs AS (
  SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED' AND started_at IS NOT NULL
), read_rows AS (
  SELECT o.*, r.run_id, r.started_at FROM order_landing o ASOF JOIN runs r ON o.uploaded_at <= r.started_at
), orders AS (
  SELECT order_id, store_id, started_at, run_id,
         coalesce(list_sum(list_transform(items, lambda i: i.qty * i.unit_price)), 0) AS revenue,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t
  FROM read_rows
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
)
SELECT r.run_id, o.store_id, count(*) AS orders, sum(o.revenue)::DECIMAL(38, 2) AS revenue, max(o.t) AS last_order_time
FROM runs r JOIN orders o ON (o.started_at, o.run_id) <= (r.started_at, r.run_id)
GROUP BY r.run_id, o.store_id
