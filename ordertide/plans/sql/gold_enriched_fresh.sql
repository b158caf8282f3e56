-- Order lines with dimensions as they stand when each line's run starts.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.*, ru.started_at AS run_started,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
), l AS (
  SELECT r.*, u.pos - 1 AS line_pos, r.items[u.pos] AS x FROM r, LATERAL (SELECT unnest(range(1, len(r.items) + 1)) AS pos) u
)
SELECT l.file_name, l.kafka_partition, l.kafka_offset, CAST(l.line_pos AS INTEGER) AS line_pos, l.order_id, l.store_id, l.x.item_id AS item_id,
       l.x.qty AS qty, CAST(CAST(l.x.qty AS DECIMAL(38,0)) * l.x.unit_price AS DECIMAL(38,2)) AS line_amount, l.t AS event_time,
       s.city, s.region, m.item_name, m.category
FROM l LEFT JOIN outlets s ON s.store_id = l.store_id AND (s.added_at IS NULL OR s.added_at <= l.run_started)
       LEFT JOIN menu m ON m.item_id = l.x.item_id
