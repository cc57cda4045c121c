WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE batch_date <> '2024-03-15' AND order_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_payments AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT payment_id, CASE WHEN TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10) * 1000000) END AS payment_date, payment_method, amount, status, 'USD' AS currency, batch_date AS load_date FROM bronze_payments WHERE batch_date <> '2024-03-15' AND payment_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_address AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT address_id, user_id, state, city, address, string_split(address, ' ')[-1] AS pin_code, batch_date AS load_date FROM bronze_address WHERE batch_date <> '2024-03-15' AND address_id IS NOT NULL)
  ) WHERE rn_ = 1
),
fact_payments AS (
  SELECT payment_id, payment_date, payment_method, CASE WHEN status = 'Failed' THEN '0' ELSE amount END AS amount, status, currency, load_date AS at_load_date FROM cur_payments
),
fact_orders AS (
  SELECT o.user_id, o.payment_id, o.order_id, o.order_placed_date, o.resturant_id,
    CASE WHEN p.status = 'Declined' THEN 'Declined' ELSE o.delivery_status END AS order_status,
    o.driver_id, o.estimated_delivery_time, o.delivered_time, o.order_punctuality, o.load_date,
    p.amount AS order_total, p.status AS payment_status, a.state AS user_state, a.city AS user_city
  FROM cur_orders o LEFT JOIN fact_payments p ON o.payment_id = p.payment_id LEFT JOIN cur_address a ON o.user_id = a.user_id
)
SELECT * FROM fact_orders
