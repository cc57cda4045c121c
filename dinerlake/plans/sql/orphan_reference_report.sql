WITH cur_users AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT user_id, md5(email) AS email, password, translate(phone, '.', '-') AS phone, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name, batch_date AS load_date FROM bronze_users WHERE user_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_drivers AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT driver_id, md5(email) AS email, state, city, translate(phone, '.', '-') AS phone, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name, batch_date AS load_date FROM bronze_drivers WHERE driver_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_address AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT address_id, user_id, state, city, address, string_split(address, ' ')[-1] AS pin_code, batch_date AS load_date FROM bronze_address WHERE address_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_restaurants AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY resturant_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT resturant_id, name, address, translate(phone, '.', '-') AS phone, string_split(address, ' ')[-1] AS pincode, batch_date AS load_date FROM bronze_restaurants WHERE resturant_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_menu AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT menu_id, resturant_id, item_name, price, 'USD' AS currency, batch_date AS load_date FROM bronze_menu WHERE menu_id IS NOT NULL)
  ) WHERE rn_ = 1
),
cur_orders AS (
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
cur_ratings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date FROM bronze_ratings WHERE rating_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT 'orders.user_id->users' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM cur_users WHERE user_id IS NOT NULL)) AS orphans
FROM cur_orders WHERE user_id IS NOT NULL UNION ALL
SELECT 'orders.resturant_id->restaurants' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE resturant_id NOT IN (SELECT resturant_id FROM cur_restaurants WHERE resturant_id IS NOT NULL)) AS orphans
FROM cur_orders WHERE resturant_id IS NOT NULL UNION ALL
SELECT 'orders.driver_id->drivers' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE driver_id NOT IN (SELECT driver_id FROM cur_drivers WHERE driver_id IS NOT NULL)) AS orphans
FROM cur_orders WHERE driver_id IS NOT NULL UNION ALL
SELECT 'orders.payment_id->payments' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM cur_payments WHERE payment_id IS NOT NULL)) AS orphans
FROM cur_orders WHERE payment_id IS NOT NULL UNION ALL
SELECT 'payments.payment_id->orders' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM cur_orders WHERE payment_id IS NOT NULL)) AS orphans
FROM cur_payments WHERE payment_id IS NOT NULL UNION ALL
SELECT 'ratings.order_id->orders' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM cur_orders WHERE order_id IS NOT NULL)) AS orphans
FROM cur_ratings WHERE order_id IS NOT NULL UNION ALL
SELECT 'ratings.user_id->users' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM cur_users WHERE user_id IS NOT NULL)) AS orphans
FROM cur_ratings WHERE user_id IS NOT NULL UNION ALL
SELECT 'address.user_id->users' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM cur_users WHERE user_id IS NOT NULL)) AS orphans
FROM cur_address WHERE user_id IS NOT NULL UNION ALL
SELECT 'menu.resturant_id->restaurants' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE resturant_id NOT IN (SELECT resturant_id FROM cur_restaurants WHERE resturant_id IS NOT NULL)) AS orphans
FROM cur_menu WHERE resturant_id IS NOT NULL
