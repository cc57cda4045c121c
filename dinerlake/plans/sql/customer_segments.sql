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
),
fact_payments AS (
  SELECT payment_id, payment_date, payment_method, CASE WHEN status = 'Failed' THEN '0' ELSE amount END AS amount, status, currency, load_date AS at_load_date FROM cur_payments
),
paid AS (SELECT payment_id, CASE WHEN regexp_matches(trim(amount), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(amount) AS DECIMAL(20,2)) END AS amount_value FROM fact_payments),
summary AS (
  SELECT o.user_id, count(*) AS orders, max(o.order_placed_date) AS last_order, coalesce(sum(p.amount_value), 0) AS spent
  FROM cur_orders o LEFT JOIN paid p ON o.payment_id = p.payment_id
  WHERE o.user_id IS NOT NULL AND o.order_placed_date >= '2024-03-01' AND o.order_placed_date < '2024-05-01'
  GROUP BY o.user_id
)
SELECT user_id,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM summary
