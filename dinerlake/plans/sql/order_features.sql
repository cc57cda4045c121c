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
counted AS (SELECT *, epoch(order_placed_date)::BIGINT AS t FROM cur_orders WHERE order_placed_date >= TIMESTAMP '2024-03-01' AND order_placed_date < TIMESTAMP '2024-05-01'),
by_user AS (
  SELECT a.order_id, count(b.order_id) AS n, a.t - max(b.t) AS gap,
    count(*) FILTER (WHERE p.status IN ('Failed', 'Declined') AND p.payment_date < a.order_placed_date) AS failed
  FROM counted a LEFT JOIN counted b ON a.user_id = b.user_id AND b.t < a.t LEFT JOIN cur_payments p ON b.payment_id = p.payment_id
  WHERE a.user_id IS NOT NULL GROUP BY a.order_id, a.t
),
by_restaurant AS (
  SELECT a.order_id, count(*) FILTER (WHERE b.t < a.t AND b.t >= a.t - 604800) AS recent,
    avg(b.delivered_time) FILTER (WHERE b.delivered_time > 0 AND b.t + b.delivered_time::BIGINT * 60 < a.t) AS minutes
  FROM counted a JOIN counted b ON a.resturant_id = b.resturant_id GROUP BY a.order_id
)
SELECT order_id, order_placed_date, n AS user_orders, gap AS user_last_gap, failed AS user_failed_payments,
  recent AS restaurant_orders_7d, minutes AS restaurant_avg_minutes
FROM counted LEFT JOIN by_user USING (order_id) LEFT JOIN by_restaurant USING (order_id)
