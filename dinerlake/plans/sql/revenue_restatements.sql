WITH batches AS (SELECT DISTINCT batch_date AS b FROM (SELECT batch_date FROM bronze_orders UNION ALL SELECT batch_date FROM bronze_payments)),
orders_then AS (
  SELECT b, payment_id, TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 AS t
  FROM batches JOIN bronze_orders o ON o.batch_date <= b WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, order_id ORDER BY batch_date DESC) = 1
),
payments_then AS (
  SELECT b, payment_id, CASE WHEN status = 'Failed' THEN '0' ELSE trim(amount) END AS amount
  FROM batches JOIN bronze_payments p ON p.batch_date <= b WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, payment_id ORDER BY batch_date DESC) = 1
),
figures AS (
  SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS order_day, o.b, count(*) AS orders,
    coalesce(sum(CASE WHEN regexp_matches(amount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(amount AS DECIMAL(20,2)) END), 0) AS revenue
  FROM orders_then o LEFT JOIN payments_then p ON o.b = p.b AND o.payment_id = p.payment_id
  WHERE t BETWEEN -62135596800 AND 253402300799 GROUP BY ALL
),
filled AS (
  SELECT d.order_day, batches.b, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT order_day FROM figures) d CROSS JOIN batches LEFT JOIN figures f ON f.order_day = d.order_day AND f.b = batches.b
)
SELECT order_day, b AS batch_date, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue FROM filled
WINDOW w AS (PARTITION BY order_day ORDER BY b)
QUALIFY (orders, revenue) IS DISTINCT FROM (lag(orders, 1, 0) OVER w, lag(revenue, 1, 0) OVER w)
