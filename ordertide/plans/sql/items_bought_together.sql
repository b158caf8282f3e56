WITH orders AS (
  SELECT order_id, items FROM order_landing
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
), contents AS (
  SELECT DISTINCT order_id, item.item_id FROM (SELECT order_id, unnest(items) AS item FROM orders) WHERE item.item_id IS NOT NULL
), singles AS (
  SELECT item_id, count(*) AS n FROM contents GROUP BY item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_both, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.item_id < b.item_id
JOIN singles x ON x.item_id = a.item_id JOIN singles y ON y.item_id = b.item_id
GROUP BY a.item_id, b.item_id
