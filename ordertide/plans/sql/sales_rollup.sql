-- Daily orders and revenue at outlet, city, region and chain level.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), v AS (
  SELECT o.order_id, o.store_id, s.region, s.city, CAST(o.t + INTERVAL 330 MINUTE AS DATE) AS order_date,
         (SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(o.items) AS x) AS q(x)) AS rev
  FROM o LEFT JOIN outlets s ON s.store_id = o.store_id WHERE o.t IS NOT NULL
)
SELECT 'store' AS level, order_date, region, city, store_id, count(*) AS orders, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue FROM v GROUP BY order_date, region, city, store_id
UNION ALL
SELECT 'city', order_date, region, city, NULL, count(*), CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) FROM v GROUP BY order_date, region, city
UNION ALL
SELECT 'region', order_date, region, NULL, NULL, count(*), CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) FROM v GROUP BY order_date, region
UNION ALL
SELECT 'all', order_date, NULL, NULL, NULL, count(*), CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) FROM v GROUP BY order_date
