WITH runs AS (
  SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED' AND started_at IS NOT NULL
), orders AS (
  SELECT order_id, channel, r.run_id, r.started_at,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs r ON o.uploaded_at <= r.started_at
  QUALIFY t IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
), latest AS (
  SELECT r.run_id, max(max(o.t)) OVER (ORDER BY r.started_at, r.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM runs r LEFT JOIN orders o ON o.run_id = r.run_id GROUP BY r.run_id, r.started_at
), behind AS (
  SELECT channel, epoch_us(m) - epoch_us(t) AS behind_us FROM orders JOIN latest USING (run_id)
), candidates AS (
  SELECT DISTINCT channel, greatest(coalesce(behind_us // 1000000 + 1, 0), 0) AS d FROM behind
  UNION SELECT DISTINCT channel, 0 FROM behind
), losses AS (
  SELECT c.channel, c.d, count(*) AS orders, count(*) FILTER (b.behind_us >= c.d * 1000000) AS lost
  FROM candidates c JOIN behind b ON b.channel IS NOT DISTINCT FROM c.channel GROUP BY ALL
)
SELECT channel, loss_per_mille, max(orders) AS orders, min(d)::BIGINT AS delay_s
FROM losses, (SELECT unnest([5, 10, 20, 50]) AS loss_per_mille)
WHERE lost * 1000 <= loss_per_mille * orders
GROUP BY channel, loss_per_mille
