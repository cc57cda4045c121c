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
cur_ratings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date FROM bronze_ratings WHERE rating_id IS NOT NULL)
  ) WHERE rn_ = 1
),
scores AS (
  SELECT order_id, sum(score) AS scores, count(*) AS rated
  FROM (SELECT order_id, CASE WHEN regexp_matches(trim(raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(raitings) AS DOUBLE) END AS score FROM cur_ratings)
  WHERE score BETWEEN 1 AND 5 AND order_id IS NOT NULL GROUP BY order_id
)
SELECT o.resturant_id, CAST(date_trunc('week', o.order_placed_date) AS DATE) AS week_start, count(*) AS orders,
  CAST(coalesce(sum(p.amount_value), 0) AS DECIMAL(20,2)) AS revenue,
  count(*) FILTER (WHERE o.delivery_status = 'Delivered' AND o.order_punctuality = 'order delayed')
    / nullif(count(*) FILTER (WHERE o.delivery_status = 'Delivered'), 0) AS late_share,
  sum(s.scores) / sum(s.rated) AS avg_rating
FROM cur_orders o LEFT JOIN paid p ON o.payment_id = p.payment_id LEFT JOIN scores s ON o.order_id = s.order_id
WHERE o.order_placed_date IS NOT NULL
GROUP BY ALL
