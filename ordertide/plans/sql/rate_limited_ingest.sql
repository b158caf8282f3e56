-- The micro-batches each run makes when a batch takes at most 20 files.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
f AS (SELECT file_name, min(uploaded_at) AS uploaded_at, count(*) AS records FROM order_landing GROUP BY file_name),
r AS (SELECT f.*, ru.run_id FROM f ASOF JOIN runs ru ON f.uploaded_at <= ru.started_at),
s AS (SELECT *, CAST((row_number() OVER (PARTITION BY run_id ORDER BY uploaded_at, file_name) - 1) // 20 AS INTEGER) AS batch_seq FROM r)
SELECT run_id, batch_seq, CAST(count(*) AS INTEGER) AS files, CAST(sum(records) AS BIGINT) AS records,
       arg_min(file_name, (uploaded_at, file_name)) AS first_file, arg_max(file_name, (uploaded_at, file_name)) AS last_file
FROM s GROUP BY run_id, batch_seq
