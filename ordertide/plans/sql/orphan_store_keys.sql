-- Store ids on orders with no outlet row of exactly the same text.
WITH o AS (SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items FROM order_landing GROUP BY order_id)
SELECT o.store_id, count(*) AS orders, CAST(sum(coalesce(len(o.items), 0)) AS BIGINT) AS lines
FROM o WHERE NOT EXISTS (SELECT 1 FROM outlets s WHERE s.store_id = o.store_id)
GROUP BY o.store_id
