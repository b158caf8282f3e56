-- Distinct order ids read up to each successful run.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (SELECT o.order_id, ru.started_at FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at),
f AS (SELECT order_id, min(started_at) AS first_start FROM r GROUP BY order_id),
c AS (SELECT runs.run_id, runs.started_at, count(f.order_id) AS n FROM runs LEFT JOIN f ON f.first_start = runs.started_at GROUP BY 1, 2)
SELECT run_id, CAST(sum(n) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_orders FROM c
