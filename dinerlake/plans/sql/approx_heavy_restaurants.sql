WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT resturant_id, count(*) / (SELECT count(*) FROM cur_orders) AS approx_share FROM cur_orders GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM cur_orders) >= 0.0095
