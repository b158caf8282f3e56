-- Lines of outlets that were added after the first run started: the lines a repair fills in.
WITH first_run AS (
  SELECT min(started_at) AS started_at FROM job_runs WHERE status = 'SUCCEEDED'
), read_rows AS (
  SELECT o.* FROM order_landing o
  WHERE o.uploaded_at <= (SELECT max(started_at) FROM job_runs WHERE status = 'SUCCEEDED')
), lines AS (
  SELECT file_name, kafka_partition, kafka_offset, order_id, store_id,
         unnest(range(len(items)))::INT AS line_pos
  FROM read_rows
)
SELECT l.file_name, l.kafka_partition, l.kafka_offset, l.line_pos, l.order_id, l.store_id, s.city, s.region
FROM lines l JOIN outlets s ON s.store_id = l.store_id
WHERE s.added_at > (SELECT started_at FROM first_run)
