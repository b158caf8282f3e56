-- Daily outlet summary over distinct orders with a valid event time.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items, any_value(order_ts) AS order_ts
  FROM order_landing GROUP BY order_id
), ot AS (
  SELECT *, CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN timezone('UTC', try_cast(order_ts AS TIMESTAMPTZ)) END AS t
  FROM o
), v AS (
  SELECT *, CAST(t + INTERVAL 330 MINUTE AS DATE) AS order_date FROM ot WHERE t IS NOT NULL
), p AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(status) AS status,
         CASE WHEN regexp_full_match(any_value(payment_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(payment_ts) AS TIMESTAMPTZ)) END AS pt
  FROM payment_landing GROUP BY payment_id
), paid AS (
  SELECT DISTINCT v.order_id FROM v JOIN p ON p.order_id = v.order_id
  WHERE p.status = 'SUCCESS' AND p.pt IS NOT NULL AND p.pt >= v.t AND p.pt <= v.t + INTERVAL 15 MINUTE
), lines AS (
  SELECT v.order_id, sum(CAST(u.it.qty AS DECIMAL(38,0)) * u.it.unit_price) AS rev, sum(u.it.qty) AS units
  FROM v, LATERAL (SELECT unnest(v.items) AS it) u GROUP BY v.order_id
)
SELECT v.order_date, v.store_id, s.city, s.region,
       count(*) AS orders,
       CAST(coalesce(sum(l.rev), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units,
       count(pd.order_id) AS paid_orders,
       count(*) - count(pd.order_id) AS unpaid_orders
FROM v LEFT JOIN lines l ON l.order_id = v.order_id
       LEFT JOIN paid pd ON pd.order_id = v.order_id
       LEFT JOIN outlets s ON s.store_id = v.store_id
GROUP BY v.order_date, v.store_id, s.city, s.region
