WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(order_placed_date AS DATE)) AS DATE) AS week FROM cur_orders
  WHERE user_id IS NOT NULL AND order_placed_date >= TIMESTAMP '2024-03-01' AND order_placed_date < TIMESTAMP '2024-05-01'),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
