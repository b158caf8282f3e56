-- Order ids carried by more than one raw record, with every copy's position.
WITH r AS (
  SELECT "partition", "offset", value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM customer_order_records
), d AS (
  SELECT *,
         CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id
  FROM r
)
SELECT order_id, count(*) AS copies, list_sort(list(CAST("partition" AS BIGINT) * 1099511627776 + "offset")) AS positions,
       count(DISTINCT value) = 1 AS same_value
FROM d WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
