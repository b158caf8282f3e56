-- One row per item of every landed order row that a run has read.
WITH runs AS (SELECT run_id, started_at FROM job_runs WHERE status = 'SUCCEEDED'),
r AS (
  SELECT o.*, ru.run_id,
         CASE WHEN regexp_full_match(o.order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(o.order_ts AS TIMESTAMPTZ)) END AS t
  FROM order_landing o ASOF JOIN runs ru ON o.uploaded_at <= ru.started_at
), l AS (
  SELECT r.*, u.pos - 1 AS line_pos, r.items[u.pos] AS x
  FROM r, LATERAL (SELECT unnest(range(1, len(r.items) + 1)) AS pos) u
)
SELECT order_id, store_id, channel, payment_method, currency, order_total, CAST(line_pos AS INTEGER) AS line_pos,
       x.item_id AS item_id, x.qty AS qty, x.unit_price AS unit_price,
       CAST(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price AS DECIMAL(38,2)) AS line_amount,
       CAST(t + INTERVAL 330 MINUTE AS DATE) AS order_date, t AS event_time, file_name, kafka_partition, kafka_offset, run_id
FROM l
