-- Three best-selling items by units per outlet per local hour.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), l AS (
  SELECT o.store_id, date_trunc('hour', o.t + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE AS hour_start,
         u.x.item_id AS item_id, u.x.qty AS qty, CAST(u.x.qty AS DECIMAL(38,0)) * u.x.unit_price AS amt
  FROM o, LATERAL (SELECT unnest(o.items) AS x) u WHERE o.t IS NOT NULL
), a AS (
  SELECT store_id, hour_start, item_id, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(amt) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, hour_start ORDER BY units DESC NULLS LAST, item_id ASC NULLS LAST) AS rank FROM a
)
SELECT store_id, hour_start, CAST(rank AS INTEGER) AS rank, item_id, units, revenue FROM r WHERE rank <= 3
