WITH orders AS (
  SELECT order_id, store_id, coalesce(order_total, 0) AS total FROM order_landing
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
), payments AS (
  SELECT order_id, coalesce(amount, 0) AS amount FROM payment_landing WHERE status = 'SUCCESS'
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY uploaded_at, file_name, kafka_partition, kafka_offset) = 1
), paid AS (
  SELECT order_id, sum(amount) AS amount FROM payments GROUP BY order_id
), settled AS (
  SELECT o.store_id, o.total, p.amount FROM orders o LEFT JOIN paid p ON p.order_id = o.order_id
)
SELECT 'OUTLET' AS scope, store_id, count(*) AS orders, sum(total) AS billed, coalesce(sum(amount), 0) AS collected,
       count(*) FILTER (amount IS NULL) AS unpaid_orders, coalesce(sum(total) FILTER (amount IS NULL), 0) AS unpaid,
       coalesce(sum(greatest(total - amount, 0)) FILTER (amount IS NOT NULL), 0) AS short_paid,
       coalesce(sum(greatest(amount - total, 0)) FILTER (amount IS NOT NULL), 0) AS over_paid
FROM settled GROUP BY store_id
UNION ALL
SELECT 'NO_ORDER', NULL, 0, 0, coalesce(sum(amount), 0), 0, 0, 0, coalesce(sum(amount), 0)
FROM paid WHERE order_id NOT IN (SELECT order_id FROM orders)
