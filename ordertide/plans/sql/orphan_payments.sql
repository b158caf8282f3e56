-- Payments whose order id never appears among landed orders.
WITH p AS (SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status, any_value(amount) AS amount,
                  any_value(payment_ts) AS payment_ts FROM payment_landing GROUP BY payment_id)
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM order_landing o WHERE o.order_id = p.order_id)
