-- For candidate delays: rows on time, late inside an open 1-minute window, and late outside.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
pr AS (SELECT runs.run_id, runs.started_at, max(v.t) AS mx FROM runs LEFT JOIN v ON v.run_id = runs.run_id GROUP BY 1, 2),
m AS (SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM pr),
x AS (SELECT v.t, m.m, time_bucket(INTERVAL 1 MINUTE, v.t) + INTERVAL 1 MINUTE AS wend FROM v JOIN m ON m.run_id = v.run_id),
d AS (SELECT unnest([30, 60, 120, 300, 600, 900]) AS delay_s),
c AS (
  SELECT d.delay_s, count(*) AS rows, count(*) FILTER (WHERE x.m IS NULL OR x.t >= x.m) AS on_time,
         count(*) FILTER (WHERE x.t < x.m AND x.wend > x.m - d.delay_s * INTERVAL 1 SECOND) AS late_inside
  FROM x, d GROUP BY d.delay_s
)
SELECT CAST(delay_s AS INTEGER) AS delay_s, rows, on_time, late_inside, rows - on_time - late_inside AS late_outside,
       CAST(rows - on_time - late_inside AS DOUBLE) / rows AS dropped_share
FROM c
