-- Order and payment rows whose event-time text is missing or does not parse.
WITH a AS (
  SELECT topic, file_name, kafka_partition, kafka_offset, order_id AS record_id, order_ts AS raw_ts FROM order_landing
  UNION ALL
  SELECT topic, file_name, kafka_partition, kafka_offset, payment_id, payment_ts FROM payment_landing
), c AS (
  SELECT *, CASE WHEN regexp_full_match(raw_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN try_cast(raw_ts AS TIMESTAMPTZ) END AS t FROM a
)
SELECT topic, file_name, kafka_partition, kafka_offset, record_id, raw_ts,
       CASE WHEN raw_ts IS NULL OR trim(raw_ts) = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM c WHERE t IS NULL
