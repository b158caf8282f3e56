-- One row per topic coordinate across both landing tables, from its earliest copy.
WITH a AS (
  SELECT topic, kafka_partition, kafka_offset, order_id AS record_key, file_name, uploaded_at FROM order_landing
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, payment_id, file_name, uploaded_at FROM payment_landing
)
SELECT topic, kafka_partition, kafka_offset,
       arg_min(record_key, (uploaded_at, file_name)) AS record_key,
       arg_min(file_name, (uploaded_at, file_name)) AS file_name,
       min(uploaded_at) AS uploaded_at,
       count(*) AS copies
FROM a GROUP BY 1, 2, 3
