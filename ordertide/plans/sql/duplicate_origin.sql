-- Every repeated order record, as a replay or a re-send.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS n,
         first_value(file_name) OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS first_file,
         row_number() OVER (PARTITION BY order_id, topic, kafka_partition, kafka_offset ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) AS m
  FROM order_landing
)
SELECT order_id, file_name, kafka_partition, kafka_offset, CASE WHEN m > 1 THEN 'replay' ELSE 'resend' END AS origin, first_file
FROM r WHERE n > 1
