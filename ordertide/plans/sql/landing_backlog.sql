WITH records AS (
  SELECT topic, kafka_partition, kafka_offset, min(kafka_ts) AS made, min(uploaded_at) AS seen
  FROM (SELECT topic, kafka_partition, kafka_offset, kafka_ts, uploaded_at FROM order_landing
        UNION ALL SELECT topic, kafka_partition, kafka_offset, kafka_ts, uploaded_at FROM payment_landing)
  GROUP BY ALL
), minutes AS (
  SELECT DISTINCT topic, kafka_partition, date_trunc('minute', unnest([made, seen])) AS minute_start FROM records
), produced AS (
  SELECT topic, kafka_partition, date_trunc('minute', made) AS minute_start, count(*) AS produced FROM records GROUP BY ALL
), landed AS (
  SELECT topic, kafka_partition, date_trunc('minute', seen) AS minute_start, count(*) AS landed,
         max(epoch_us(seen) - epoch_us(made)) / 1e6 AS slowest_s
  FROM records GROUP BY ALL
)
SELECT m.topic, m.kafka_partition, m.minute_start, coalesce(produced, 0) AS produced, coalesce(landed, 0) AS landed,
       sum(coalesce(produced, 0) - coalesce(landed, 0)) OVER (PARTITION BY m.topic, m.kafka_partition ORDER BY m.minute_start)::BIGINT AS backlog,
       slowest_s
FROM minutes m
LEFT JOIN produced p ON p.topic = m.topic AND p.kafka_partition = m.kafka_partition AND p.minute_start = m.minute_start
LEFT JOIN landed l ON l.topic = m.topic AND l.kafka_partition = m.kafka_partition AND l.minute_start = m.minute_start
