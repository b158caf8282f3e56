-- Per hop from event to pick-up: rows, nearest-rank p50 and p95, maximum and rows over a minute.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.kafka_ts, o.uploaded_at, ru.started_at AS picked,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN try_cast(o.order_ts AS TIMESTAMPTZ) END AS t
  FROM order_landing o ASOF LEFT JOIN runs ru ON o.uploaded_at <= ru.started_at
),
h AS (
  SELECT 'event_to_produced' AS hop, CAST(floor((epoch_us(kafka_ts) - epoch_us(t)) / 1000.0) AS BIGINT) AS ms FROM r
  UNION ALL SELECT 'produced_to_uploaded', CAST(floor((epoch_us(uploaded_at) - epoch_us(kafka_ts)) / 1000.0) AS BIGINT) FROM r
  UNION ALL SELECT 'uploaded_to_picked', CAST(floor((epoch_us(picked) - epoch_us(uploaded_at)) / 1000.0) AS BIGINT) FROM r
  UNION ALL SELECT 'event_to_picked', CAST(floor((epoch_us(picked) - epoch_us(t)) / 1000.0) AS BIGINT) FROM r
),
k AS (SELECT hop, ms, row_number() OVER (PARTITION BY hop ORDER BY ms) AS rn, count(*) OVER (PARTITION BY hop) AS n FROM h WHERE ms IS NOT NULL)
SELECT hop, n AS rows, min(ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms, min(ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
       max(ms) AS max_ms, count(*) FILTER (WHERE ms > 60000) AS over_1min
FROM k GROUP BY hop, n
