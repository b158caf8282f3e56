-- Item ids on order lines with no menu row of exactly the same text.
WITH o AS (SELECT order_id, any_value(items) AS items FROM order_landing GROUP BY order_id),
l AS (SELECT o.order_id, u.x.item_id AS item_id, u.x.qty AS qty FROM o, LATERAL (SELECT unnest(o.items) AS x) u)
SELECT item_id, count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(qty) AS BIGINT) AS units
FROM l WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.item_id = l.item_id)
GROUP BY item_id
