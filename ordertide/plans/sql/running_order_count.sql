-- Landed order rows read up to each successful run.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (SELECT ru.run_id FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at),
c AS (SELECT runs.run_id, runs.started_at, count(r.run_id) AS n FROM runs LEFT JOIN r ON r.run_id = runs.run_id GROUP BY 1, 2)
SELECT run_id, CAST(sum(n) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows FROM c
