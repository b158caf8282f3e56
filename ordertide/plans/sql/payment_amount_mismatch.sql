-- Successful payments whose amount differs from the order total, or where either is missing.
WITH o AS (SELECT order_id, any_value(order_total) AS order_total FROM order_landing GROUP BY order_id),
p AS (SELECT payment_id, any_value(order_id) AS order_id, any_value(amount) AS amount, any_value(status) AS status
      FROM payment_landing GROUP BY payment_id)
SELECT p.payment_id, p.order_id, p.amount, o.order_total, CAST(p.amount - o.order_total AS DECIMAL(38,2)) AS difference
FROM p JOIN o ON o.order_id = p.order_id
WHERE p.status = 'SUCCESS' AND (p.amount IS NULL OR o.order_total IS NULL OR p.amount <> o.order_total)
