-- Orders and spend per customer per emitted 1-minute window sliding by 30 seconds, 30-second cutoff.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT "timestamp" AS kafka_ts,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM customer_order_records
), d AS (
  SELECT kafka_ts,
         CASE WHEN json_type(j, '$.customer') = 'VARCHAR' THEN json_extract_string(j, '$.customer') END AS customer,
         CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.amount')::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.order_ts') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(json_extract(j, '$.order_ts')::BIGINT * 1000) END AS t
  FROM r
), v AS (SELECT d.*, ru.run_id, ru.started_at FROM d ASOF JOIN runs ru ON d.kafka_ts <= ru.started_at WHERE d.t IS NOT NULL),
pr AS (SELECT runs.run_id, runs.started_at, max(v.t) AS mx FROM runs LEFT JOIN v ON v.run_id = runs.run_id GROUP BY 1, 2),
wm AS (
  SELECT run_id, max(mx) OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS wm_before,
         max(mx) OVER () - INTERVAL 30 SECOND AS final_wm FROM pr
),
w AS (
  SELECT v.*, wm.wm_before, wm.final_wm, time_bucket(INTERVAL 30 SECOND, v.t) - k * INTERVAL 30 SECOND AS ws
  FROM v JOIN wm ON wm.run_id = v.run_id, (SELECT unnest([0, 1]) AS k) ks
)
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, customer, count(*) AS order_count, sum(amount) AS total_amount
FROM w WHERE (wm_before IS NULL OR ws + INTERVAL 1 MINUTE > wm_before) AND ws + INTERVAL 1 MINUTE <= final_wm
GROUP BY 1, 2, 3
