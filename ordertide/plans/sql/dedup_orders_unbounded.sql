-- Orders surviving deduplication on order_id after a 2-minute cutoff, keys kept forever.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.order_id, o.file_name, o.kafka_partition, o.kafka_offset, o.uploaded_at, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
pr AS (SELECT runs.run_id, runs.started_at, max(v.t) AS mx FROM runs LEFT JOIN v ON v.run_id = runs.run_id GROUP BY 1, 2),
wm AS (SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_before FROM pr),
k AS (SELECT v.* FROM v JOIN wm ON wm.run_id = v.run_id WHERE wm.wm_before IS NULL OR v.t > wm.wm_before),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM k) WHERE rn = 1)
SELECT order_id, t AS event_time, run_id, file_name, kafka_partition, kafka_offset FROM f
