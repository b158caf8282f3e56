-- Per landing file: records, partitions, production span, run and replay flag.
WITH a AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, file_name, uploaded_at FROM order_landing
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, file_name, uploaded_at FROM payment_landing
), f AS (
  SELECT *, min(uploaded_at) OVER (PARTITION BY topic, kafka_partition, kafka_offset) < uploaded_at AS seen_before FROM a
), g AS (
  SELECT file_name, any_value(topic) AS topic, min(uploaded_at) AS uploaded_at, count(*) AS records, count(DISTINCT kafka_partition) AS partitions,
         min(kafka_ts) AS first_produced, max(kafka_ts) AS last_produced, bool_and(seen_before) AS replay
  FROM f GROUP BY file_name
), runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED')
SELECT g.file_name, g.topic, g.uploaded_at, g.records, g.partitions, g.first_produced, g.last_produced, ru.run_id, g.replay
FROM g ASOF LEFT JOIN runs ru ON g.uploaded_at <= ru.started_at
