-- Per outlet: gold revenue against a direct sum, the gap split into late drops and still-open windows.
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
  SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_before,
         max(mx) OVER () - INTERVAL 2 MINUTE AS final_wm FROM pr
),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM lr) WHERE rn = 1
),
c AS (
  SELECT f.store_id, coalesce(f.t <= wm.wm_before, false) AS late, time_bucket(INTERVAL 1 MINUTE, f.t) + INTERVAL 1 MINUTE <= wm.final_wm AS emitted,
         (SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(f.items) AS x) AS q(x)) AS rev
  FROM f JOIN wm ON wm.run_id = f.run_id
),
g AS (
  SELECT store_id, sum(rev) FILTER (WHERE NOT late AND emitted) AS gold, sum(rev) FILTER (WHERE late) AS late_rev,
         sum(rev) FILTER (WHERE NOT late AND NOT emitted) AS open_rev FROM c GROUP BY store_id
),
o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN try_cast(any_value(order_ts) AS TIMESTAMPTZ) END AS t
  FROM order_landing GROUP BY order_id
),
s AS (
  SELECT store_id, sum((SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(o.items) AS x) AS q(x))) AS silver
  FROM o WHERE t IS NOT NULL GROUP BY store_id
)
SELECT coalesce(s.store_id, g.store_id) AS store_id,
       CAST(coalesce(g.gold, 0) AS DECIMAL(38,2)) AS gold_revenue, CAST(coalesce(s.silver, 0) AS DECIMAL(38,2)) AS silver_revenue,
       CAST(coalesce(g.late_rev, 0) AS DECIMAL(38,2)) AS late_revenue, CAST(coalesce(g.open_rev, 0) AS DECIMAL(38,2)) AS open_revenue,
       CAST(coalesce(s.silver, 0) - coalesce(g.gold, 0) AS DECIMAL(38,2)) AS difference
FROM s FULL OUTER JOIN g ON g.store_id IS NOT DISTINCT FROM s.store_id
