-- Per outlet per emitted 2-minute window sliding by 30 seconds: revenue, orders and units under a
-- 2-minute cutoff that follows the line stream run by run.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.*, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
lr AS (SELECT * FROM r WHERE t IS NOT NULL AND len(items) > 0),
pr AS (SELECT runs.run_id, runs.started_at, max(lr.t) AS mx FROM runs LEFT JOIN lr ON lr.run_id = runs.run_id GROUP BY runs.run_id, runs.started_at),
wm AS (
  SELECT run_id,
         max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_before,
         max(mx) OVER () - INTERVAL 2 MINUTE AS final_wm
  FROM pr
),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM lr
  ) WHERE rn = 1
),
c AS (SELECT f.*, wm.final_wm FROM f JOIN wm ON wm.run_id = f.run_id WHERE wm.wm_before IS NULL OR f.t > wm.wm_before),
l AS (
  SELECT c.order_id, c.store_id, c.t, c.final_wm, u.x.qty AS qty, CAST(u.x.qty AS DECIMAL(38,0)) * u.x.unit_price AS amt
  FROM c, LATERAL (SELECT unnest(c.items) AS x) u
),
lw AS (
  SELECT l.*, time_bucket(INTERVAL 30 SECOND, t) - k * INTERVAL 30 SECOND AS ws
  FROM l, (SELECT unnest([0, 1, 2, 3]) AS k) ks
)
SELECT ws AS window_start, ws + INTERVAL 2 MINUTE AS window_end, store_id,
       CAST(sum(amt) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS order_count, CAST(sum(qty) AS BIGINT) AS units
FROM lw WHERE ws + INTERVAL 2 MINUTE <= final_wm
GROUP BY 1, 2, 3
