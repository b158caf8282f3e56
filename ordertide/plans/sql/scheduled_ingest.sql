WITH runs AS (
  SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED' AND started_at IS NOT NULL
), landed AS (
  SELECT 'bronze_orders' AS stream, uploaded_at, order_ts AS ts, 1 AS written FROM order_landing
  UNION ALL SELECT 'bronze_payments', uploaded_at, payment_ts, 1 FROM payment_landing
  UNION ALL SELECT 'silver_order_lines', uploaded_at, order_ts, coalesce(len(items), 0) FROM order_landing
), rows_read AS (
  SELECT l.stream, l.written, r.run_id,
         CASE WHEN regexp_full_match(l.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(l.ts AS TIMESTAMPTZ)) END AS t
  FROM landed l ASOF JOIN runs r ON l.uploaded_at <= r.started_at
), grid AS (
  SELECT run_id, started_at, stream FROM runs, (SELECT unnest(['bronze_orders', 'bronze_payments', 'silver_order_lines']) AS stream)
), latest AS (
  SELECT run_id, stream, max(t) FILTER (written > 0) AS latest FROM rows_read GROUP BY ALL
), limits AS (
  SELECT g.run_id, g.stream,
         max(latest) OVER (PARTITION BY g.stream ORDER BY started_at, g.run_id) - INTERVAL 2 MINUTE AS event_limit,
         max(latest) OVER (PARTITION BY g.stream ORDER BY started_at, g.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS limit_before
  FROM grid g LEFT JOIN latest l ON l.run_id = g.run_id AND l.stream = g.stream
)
SELECT l.run_id, l.stream, count(r.written) AS rows_in, coalesce(sum(r.written), 0)::BIGINT AS rows_written, any_value(l.event_limit) AS event_limit,
       coalesce(sum(r.written) FILTER (r.t <= l.limit_before), 0)::BIGINT AS late_rows
FROM limits l LEFT JOIN rows_read r ON r.run_id = l.run_id AND r.stream = l.stream
GROUP BY l.run_id, l.stream
