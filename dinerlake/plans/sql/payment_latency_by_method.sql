WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_payments AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT payment_id, CASE WHEN TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10) * 1000000) END AS payment_date, payment_method, amount, status, 'USD' AS currency, batch_date AS load_date FROM bronze_payments WHERE payment_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT p.payment_method, count(*) AS matched, avg(epoch(p.payment_date) - epoch(o.order_placed_date)) AS avg_latency_seconds,
  CAST(max(epoch(p.payment_date) - epoch(o.order_placed_date)) AS BIGINT) AS max_latency_seconds
FROM cur_orders o JOIN cur_payments p ON o.payment_id = p.payment_id
WHERE o.order_placed_date IS NOT NULL AND p.payment_date IS NOT NULL GROUP BY 1
