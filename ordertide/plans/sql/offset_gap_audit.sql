-- Maximal runs of offsets missing inside each topic partition's landed range.
WITH o AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM order_landing
  UNION
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM payment_landing
), g AS (
  SELECT topic, kafka_partition, kafka_offset, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev FROM o
)
SELECT topic, kafka_partition, prev + 1 AS gap_start, kafka_offset - 1 AS gap_end, kafka_offset - prev - 1 AS missing
FROM g WHERE kafka_offset - prev > 1
