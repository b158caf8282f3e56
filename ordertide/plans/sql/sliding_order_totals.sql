-- Order count and total per emitted 10-minute window sliding by 5 minutes, 5-minute cutoff.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.order_total, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
pr AS (SELECT runs.run_id, runs.started_at, max(v.t) AS mx FROM runs LEFT JOIN v ON v.run_id = runs.run_id GROUP BY runs.run_id, runs.started_at),
wm AS (
  SELECT run_id,
         max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS wm_before,
         max(mx) OVER () - INTERVAL 5 MINUTE AS final_wm
  FROM pr
),
w AS (
  SELECT v.*, wm.wm_before, wm.final_wm, time_bucket(INTERVAL 5 MINUTE, v.t) - k * INTERVAL 5 MINUTE AS ws
  FROM v JOIN wm ON wm.run_id = v.run_id, (SELECT unnest([0, 1]) AS k) ks
)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS order_count, CAST(sum(order_total) AS DECIMAL(38,2)) AS total_amount
FROM w WHERE (wm_before IS NULL OR ws + INTERVAL 10 MINUTE > wm_before) AND ws + INTERVAL 10 MINUTE <= final_wm
GROUP BY 1, 2
