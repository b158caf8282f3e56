-- The five biggest-spending customers per 10-minute window.
WITH r AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM customer_order_records
), d AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id,
         CASE WHEN json_type(j, '$.customer') = 'VARCHAR' THEN json_extract_string(j, '$.customer') END AS customer,
         CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.amount')::DOUBLE END AS amount,
         CASE WHEN json_type(j, '$.order_ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.order_ts')::BIGINT END AS order_ts
  FROM r
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "partition", "offset") AS rn FROM d WHERE order_id IS NOT NULL) WHERE rn = 1
), w AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(order_ts * 1000)) AS window_start, customer,
         coalesce(sum(amount), 0.0) AS spend, count(*) AS orders
  FROM f WHERE order_ts IS NOT NULL AND customer IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY spend DESC, customer ASC) AS rank FROM w
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank, customer, spend, orders FROM k WHERE rank <= 5
