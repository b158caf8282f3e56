-- Successful payments made by another method than the order's.
WITH o AS (SELECT order_id, any_value(payment_method) AS order_method FROM order_landing GROUP BY order_id),
p AS (SELECT payment_id, any_value(order_id) AS order_id, any_value(method) AS paid_method, any_value(status) AS status
      FROM payment_landing GROUP BY payment_id)
SELECT o.order_id, p.payment_id, o.order_method, p.paid_method
FROM o JOIN p ON p.order_id = o.order_id
WHERE p.status = 'SUCCESS' AND o.order_method IS DISTINCT FROM p.paid_method
