WITH c AS (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date) AS rn_ FROM c) WHERE rn_ = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_ FROM c) WHERE rn_ = 1)
SELECT f.order_id, f.order_placed_date, f.user_id, f.resturant_id, f.payment_id, l.delivery_status, l.driver_id, f.estimated_delivery_time, l.delivered_time, l.order_punctuality, l.load_date
FROM f JOIN l ON f.order_id = l.order_id
