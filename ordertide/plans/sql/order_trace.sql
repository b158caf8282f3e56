-- Per order: landed copies, replays, lines, time validity, gold outcome and payment within 15 minutes.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
base AS (
  SELECT order_id, count(*) AS landed,
         count(*) FILTER (WHERE uploaded_at > first_up) AS replays,
         CAST(max(coalesce(len(items), 0)) AS BIGINT) AS lines,
         any_value(order_ts) AS order_ts
  FROM (SELECT *, min(uploaded_at) OVER (PARTITION BY order_id, kafka_partition, kafka_offset) AS first_up FROM order_landing)
  GROUP BY order_id
), bt AS (
  SELECT *, CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t FROM base
),
r AS (
  SELECT o.*, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
lr AS (SELECT * FROM r WHERE t IS NOT NULL AND len(items) > 0),
pr AS (SELECT runs.run_id, runs.started_at, max(lr.t) AS mx FROM runs LEFT JOIN lr ON lr.run_id = runs.run_id GROUP BY runs.run_id, runs.started_at),
wm AS (SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_before FROM pr),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM lr) WHERE rn = 1),
g AS (SELECT f.order_id, coalesce(f.t <= wm.wm_before, false) AS late FROM f JOIN wm ON wm.run_id = f.run_id),
p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
),
paid AS (
  SELECT DISTINCT bt.order_id FROM bt JOIN p ON p.order_id = bt.order_id
  WHERE bt.t IS NOT NULL AND p.status = 'SUCCESS' AND p.pt >= bt.t AND p.pt <= bt.t + INTERVAL 15 MINUTE
)
SELECT bt.order_id, bt.landed, bt.replays, bt.lines, bt.t IS NOT NULL AS valid_time,
       coalesce(NOT g.late, false) AS counted, coalesce(g.late, false) AS dropped_late, paid.order_id IS NOT NULL AS paid
FROM bt LEFT JOIN g ON g.order_id = bt.order_id LEFT JOIN paid ON paid.order_id = bt.order_id
