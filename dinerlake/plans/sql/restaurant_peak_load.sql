-- Every placement compared with every order of the restaurant.
WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
),
spans AS (
  SELECT resturant_id, epoch(order_placed_date) AS opened, epoch(order_placed_date) + delivered_time * 60 AS closed, order_placed_date
  FROM cur_orders WHERE order_placed_date IS NOT NULL AND delivered_time > 0
),
moments AS (SELECT DISTINCT resturant_id, opened, order_placed_date FROM spans),
loads AS (
  SELECT m.resturant_id, m.order_placed_date, count(*) AS n
  FROM moments m JOIN spans s ON s.resturant_id = m.resturant_id AND s.opened <= m.opened AND s.closed > m.opened
  GROUP BY m.resturant_id, m.order_placed_date
)
SELECT resturant_id, order_day, n AS peak_orders, order_placed_date AS peak_at FROM (
  SELECT *, CAST(order_placed_date AS DATE) AS order_day,
    row_number() OVER (PARTITION BY resturant_id, CAST(order_placed_date AS DATE) ORDER BY n DESC, order_placed_date) AS rn_
  FROM loads
) WHERE rn_ = 1
