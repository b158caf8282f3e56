-- Orders with no kept successful payment within 15 minutes, under the smaller
-- of the two 2-minute cutoffs, with the first run whose cutoff passes
-- the order's bound.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
o AS (
  SELECT o.order_id, o.store_id, o.order_total, o.uploaded_at, o.file_name, o.kafka_partition, o.kafka_offset, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
p AS (
  SELECT p.payment_id, p.order_id, p.status, ru.run_id,
         CASE WHEN regexp_full_match(p.payment_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(p.payment_ts AS TIMESTAMPTZ)) END AS t
  FROM payment_landing p ASOF JOIN runs ru ON p.uploaded_at <= ru.started_at
),
om AS (SELECT run_id, max(t) AS mx FROM o WHERE t IS NOT NULL GROUP BY run_id),
pm AS (SELECT run_id, max(t) AS mx FROM p WHERE t IS NOT NULL GROUP BY run_id),
w AS (
  SELECT runs.run_id, runs.started_at,
         max(om.mx) OVER (ORDER BY runs.started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS ob,
         max(om.mx) OVER (ORDER BY runs.started_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 MINUTE AS oa,
         max(pm.mx) OVER (ORDER BY runs.started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS pb,
         max(pm.mx) OVER (ORDER BY runs.started_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 MINUTE AS pa
  FROM runs LEFT JOIN om ON om.run_id = runs.run_id LEFT JOIN pm ON pm.run_id = runs.run_id
),
wm AS (
  SELECT run_id, started_at,
         CASE WHEN ob IS NULL OR pb IS NULL THEN NULL ELSE least(ob, pb) END AS wb,
         CASE WHEN oa IS NULL OR pa IS NULL THEN NULL ELSE least(oa, pa) END AS wa
  FROM w
),
fo AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn
    FROM o WHERE t IS NOT NULL
  ) WHERE rn = 1
),
ko AS (SELECT fo.* FROM fo JOIN wm ON wm.run_id = fo.run_id WHERE wm.wb IS NULL OR fo.t > wm.wb),
kp AS (SELECT p.* FROM p JOIN wm ON wm.run_id = p.run_id WHERE p.status = 'SUCCESS' AND p.t IS NOT NULL AND (wm.wb IS NULL OR p.t > wm.wb)),
un AS (
  SELECT ko.* FROM ko
  WHERE NOT EXISTS (SELECT 1 FROM kp WHERE kp.order_id = ko.order_id AND kp.t >= ko.t AND kp.t <= ko.t + INTERVAL 15 MINUTE)
),
em AS (
  SELECT un.order_id, min(wm.started_at) AS first_start FROM un JOIN wm ON wm.wa >= un.t + INTERVAL 15 MINUTE GROUP BY un.order_id
)
SELECT un.order_id, un.store_id, un.t AS order_time, un.order_total, wm.run_id AS emitted_run_id
FROM un JOIN em ON em.order_id = un.order_id JOIN wm ON wm.started_at = em.first_start
