-- Decoded raw order topic with the run that reads each record.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_ts,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS record_key,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM customer_order_records
), d AS (
  SELECT *,
         CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id,
         CASE WHEN json_type(j, '$.customer') = 'VARCHAR' THEN json_extract_string(j, '$.customer') END AS customer,
         CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.amount')::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.order_ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.order_ts')::BIGINT END AS order_ts
  FROM r
)
SELECT d.topic, d."partition", d."offset", d.kafka_ts, d.record_key, d.order_id, d.customer, d.amount, d.order_ts,
       make_timestamp(d.order_ts * 1000) AS event_time, ru.run_id
FROM d ASOF LEFT JOIN runs ru ON d.kafka_ts <= ru.started_at
