WITH cur_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT order_id, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, CASE WHEN estimated_delivery_time <= delivered_time THEN 'order delayed' ELSE 'order on-time' END AS order_punctuality, batch_date AS load_date FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_ratings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date FROM bronze_ratings WHERE rating_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT o.order_punctuality, count(*) AS ratings, avg(CASE WHEN CASE WHEN regexp_matches(trim(r.raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(r.raitings) AS DOUBLE) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_matches(trim(r.raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(r.raitings) AS DOUBLE) END END) AS avg_rating
FROM cur_ratings r JOIN cur_orders o ON r.order_id = o.order_id WHERE CASE WHEN CASE WHEN regexp_matches(trim(r.raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(r.raitings) AS DOUBLE) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_matches(trim(r.raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(r.raitings) AS DOUBLE) END END IS NOT NULL GROUP BY 1
