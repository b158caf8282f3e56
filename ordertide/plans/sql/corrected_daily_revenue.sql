-- Daily outlet revenue over first-read orders with lines, with the late part shown apart.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.*, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
),
lr AS (SELECT * FROM r WHERE t IS NOT NULL AND len(items) > 0),
pr AS (SELECT runs.run_id, runs.started_at, max(lr.t) AS mx FROM runs LEFT JOIN lr ON lr.run_id = runs.run_id GROUP BY runs.run_id, runs.started_at),
wm AS (SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_before FROM pr),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS rn FROM lr) WHERE rn = 1
),
c AS (
  SELECT f.*, coalesce(f.t <= wm.wm_before, false) AS late,
         (SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(f.items) AS x) AS q(x)) AS rev
  FROM f JOIN wm ON wm.run_id = f.run_id
)
SELECT CAST(t + INTERVAL 330 MINUTE AS DATE) AS order_date, store_id,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS order_count,
       CAST(coalesce(sum(rev) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_revenue, count(*) FILTER (WHERE late) AS late_orders
FROM c GROUP BY 1, 2
