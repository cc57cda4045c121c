-- The incremental load over raw orders whose missing keys are filled in from the latest repair.
WITH repairs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, quarantined_date ORDER BY batch_date DESC) AS rn_
    FROM (SELECT DISTINCT * FROM order_key_repairs)
  ) WHERE rn_ = 1
),
repaired_orders AS (
  SELECT o.* EXCLUDE (order_id), coalesce(o.order_id, r.order_id) AS order_id
  FROM bronze_orders o LEFT JOIN repairs r ON r.payment_id = o.payment_id AND r.quarantined_date = o.batch_date
),
cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM repaired_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * FROM cur_orders
