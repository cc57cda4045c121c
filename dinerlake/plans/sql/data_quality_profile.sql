SELECT 'bronze_users' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_count,
  0 AS blank_count, count(DISTINCT user_id) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_users' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count,
  count(*) FILTER (WHERE trim(name) = '') AS blank_count, count(DISTINCT name) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_users' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count,
  count(*) FILTER (WHERE trim(email) = '') AS blank_count, count(DISTINCT email) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_users' AS table_name, 'password' AS column_name, count(*) AS row_count, count(*) - count(password) AS null_count,
  count(*) FILTER (WHERE trim(password) = '') AS blank_count, count(DISTINCT password) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_users' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count,
  count(*) FILTER (WHERE trim(phone) = '') AS blank_count, count(DISTINCT phone) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_users' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_users UNION ALL
SELECT 'bronze_address' AS table_name, 'address_id' AS column_name, count(*) AS row_count, count(*) - count(address_id) AS null_count,
  0 AS blank_count, count(DISTINCT address_id) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_address' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_count,
  0 AS blank_count, count(DISTINCT user_id) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_address' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count,
  count(*) FILTER (WHERE trim(state) = '') AS blank_count, count(DISTINCT state) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_address' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count,
  count(*) FILTER (WHERE trim(city) = '') AS blank_count, count(DISTINCT city) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_address' AS table_name, 'address' AS column_name, count(*) AS row_count, count(*) - count(address) AS null_count,
  count(*) FILTER (WHERE trim(address) = '') AS blank_count, count(DISTINCT address) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_address' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_address UNION ALL
SELECT 'bronze_restaurants' AS table_name, 'resturant_id' AS column_name, count(*) AS row_count, count(*) - count(resturant_id) AS null_count,
  0 AS blank_count, count(DISTINCT resturant_id) AS distinct_count FROM bronze_restaurants UNION ALL
SELECT 'bronze_restaurants' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count,
  count(*) FILTER (WHERE trim(name) = '') AS blank_count, count(DISTINCT name) AS distinct_count FROM bronze_restaurants UNION ALL
SELECT 'bronze_restaurants' AS table_name, 'address' AS column_name, count(*) AS row_count, count(*) - count(address) AS null_count,
  count(*) FILTER (WHERE trim(address) = '') AS blank_count, count(DISTINCT address) AS distinct_count FROM bronze_restaurants UNION ALL
SELECT 'bronze_restaurants' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count,
  count(*) FILTER (WHERE trim(phone) = '') AS blank_count, count(DISTINCT phone) AS distinct_count FROM bronze_restaurants UNION ALL
SELECT 'bronze_restaurants' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_restaurants UNION ALL
SELECT 'bronze_menu' AS table_name, 'menu_id' AS column_name, count(*) AS row_count, count(*) - count(menu_id) AS null_count,
  0 AS blank_count, count(DISTINCT menu_id) AS distinct_count FROM bronze_menu UNION ALL
SELECT 'bronze_menu' AS table_name, 'resturant_id' AS column_name, count(*) AS row_count, count(*) - count(resturant_id) AS null_count,
  0 AS blank_count, count(DISTINCT resturant_id) AS distinct_count FROM bronze_menu UNION ALL
SELECT 'bronze_menu' AS table_name, 'item_name' AS column_name, count(*) AS row_count, count(*) - count(item_name) AS null_count,
  count(*) FILTER (WHERE trim(item_name) = '') AS blank_count, count(DISTINCT item_name) AS distinct_count FROM bronze_menu UNION ALL
SELECT 'bronze_menu' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) - count(price) AS null_count,
  count(*) FILTER (WHERE trim(price) = '') AS blank_count, count(DISTINCT price) AS distinct_count FROM bronze_menu UNION ALL
SELECT 'bronze_menu' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_menu UNION ALL
SELECT 'bronze_drivers' AS table_name, 'driver_id' AS column_name, count(*) AS row_count, count(*) - count(driver_id) AS null_count,
  0 AS blank_count, count(DISTINCT driver_id) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count,
  count(*) FILTER (WHERE trim(name) = '') AS blank_count, count(DISTINCT name) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count,
  count(*) FILTER (WHERE trim(email) = '') AS blank_count, count(DISTINCT email) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count,
  count(*) FILTER (WHERE trim(state) = '') AS blank_count, count(DISTINCT state) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count,
  count(*) FILTER (WHERE trim(city) = '') AS blank_count, count(DISTINCT city) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count,
  count(*) FILTER (WHERE trim(phone) = '') AS blank_count, count(DISTINCT phone) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_drivers' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_drivers UNION ALL
SELECT 'bronze_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
  0 AS blank_count, count(DISTINCT order_id) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'order_placed_date' AS column_name, count(*) AS row_count, count(*) - count(order_placed_date) AS null_count,
  count(*) FILTER (WHERE trim(order_placed_date) = '') AS blank_count, count(DISTINCT order_placed_date) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_count,
  0 AS blank_count, count(DISTINCT user_id) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'resturant_id' AS column_name, count(*) AS row_count, count(*) - count(resturant_id) AS null_count,
  0 AS blank_count, count(DISTINCT resturant_id) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'payment_id' AS column_name, count(*) AS row_count, count(*) - count(payment_id) AS null_count,
  0 AS blank_count, count(DISTINCT payment_id) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'delivery_status' AS column_name, count(*) AS row_count, count(*) - count(delivery_status) AS null_count,
  count(*) FILTER (WHERE trim(delivery_status) = '') AS blank_count, count(DISTINCT delivery_status) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'driver_id' AS column_name, count(*) AS row_count, count(*) - count(driver_id) AS null_count,
  0 AS blank_count, count(DISTINCT driver_id) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'estimated_delivery_time' AS column_name, count(*) AS row_count, count(*) - count(estimated_delivery_time) AS null_count,
  0 AS blank_count, count(DISTINCT estimated_delivery_time) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'delivered_time' AS column_name, count(*) AS row_count, count(*) - count(delivered_time) AS null_count,
  0 AS blank_count, count(DISTINCT delivered_time) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_orders' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_orders UNION ALL
SELECT 'bronze_payments' AS table_name, 'payment_id' AS column_name, count(*) AS row_count, count(*) - count(payment_id) AS null_count,
  0 AS blank_count, count(DISTINCT payment_id) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_payments' AS table_name, 'payment_date' AS column_name, count(*) AS row_count, count(*) - count(payment_date) AS null_count,
  count(*) FILTER (WHERE trim(payment_date) = '') AS blank_count, count(DISTINCT payment_date) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_payments' AS table_name, 'payment_method' AS column_name, count(*) AS row_count, count(*) - count(payment_method) AS null_count,
  count(*) FILTER (WHERE trim(payment_method) = '') AS blank_count, count(DISTINCT payment_method) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_payments' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count,
  count(*) FILTER (WHERE trim(amount) = '') AS blank_count, count(DISTINCT amount) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_payments' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count,
  count(*) FILTER (WHERE trim(status) = '') AS blank_count, count(DISTINCT status) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_payments' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_payments UNION ALL
SELECT 'bronze_ratings' AS table_name, 'rating_id' AS column_name, count(*) AS row_count, count(*) - count(rating_id) AS null_count,
  0 AS blank_count, count(DISTINCT rating_id) AS distinct_count FROM bronze_ratings UNION ALL
SELECT 'bronze_ratings' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
  0 AS blank_count, count(DISTINCT order_id) AS distinct_count FROM bronze_ratings UNION ALL
SELECT 'bronze_ratings' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_count,
  0 AS blank_count, count(DISTINCT user_id) AS distinct_count FROM bronze_ratings UNION ALL
SELECT 'bronze_ratings' AS table_name, 'resturant_id' AS column_name, count(*) AS row_count, count(*) - count(resturant_id) AS null_count,
  0 AS blank_count, count(DISTINCT resturant_id) AS distinct_count FROM bronze_ratings UNION ALL
SELECT 'bronze_ratings' AS table_name, 'raitings' AS column_name, count(*) AS row_count, count(*) - count(raitings) AS null_count,
  count(*) FILTER (WHERE trim(raitings) = '') AS blank_count, count(DISTINCT raitings) AS distinct_count FROM bronze_ratings UNION ALL
SELECT 'bronze_ratings' AS table_name, 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS null_count,
  count(*) FILTER (WHERE trim(batch_date) = '') AS blank_count, count(DISTINCT batch_date) AS distinct_count FROM bronze_ratings
