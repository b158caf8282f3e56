-- Per outlet: peak 2-minute revenue under tumbling windows against windows sliding by 30 seconds.
WITH o AS (
  SELECT order_id, any_value(store_id) AS store_id, any_value(items) AS items,
         CASE WHEN regexp_full_match(any_value(order_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(any_value(order_ts) AS TIMESTAMPTZ)) END AS t
  FROM order_landing GROUP BY order_id
), v AS (
  SELECT store_id, t, (SELECT sum(CAST(x.qty AS DECIMAL(38,0)) * x.unit_price) FROM (SELECT unnest(o.items) AS x) AS q(x)) AS rev
  FROM o WHERE t IS NOT NULL
), tw AS (
  SELECT store_id, time_bucket(INTERVAL 2 MINUTE, t) AS ws, coalesce(sum(rev), 0) AS revenue FROM v GROUP BY 1, 2
), sw AS (
  SELECT store_id, time_bucket(INTERVAL 30 SECOND, t) - k * INTERVAL 30 SECOND AS ws, coalesce(sum(rev), 0) AS revenue
  FROM v, (SELECT unnest([0, 1, 2, 3]) AS k) ks GROUP BY 1, 2
), tp AS (
  SELECT store_id, arg_max(ws, (revenue, -epoch_us(ws))) AS ws, max(revenue) AS peak FROM tw GROUP BY store_id
), sp AS (
  SELECT store_id, arg_max(ws, (revenue, -epoch_us(ws))) AS ws, max(revenue) AS peak FROM sw GROUP BY store_id
)
SELECT tp.store_id, tp.ws AS tumbling_start, CAST(tp.peak AS DECIMAL(38,2)) AS tumbling_peak, sp.ws AS sliding_start,
       CAST(sp.peak AS DECIMAL(38,2)) AS sliding_peak, CAST(sp.peak - tp.peak AS DECIMAL(38,2)) AS gain
FROM tp JOIN sp ON sp.store_id IS NOT DISTINCT FROM tp.store_id
