SELECT 'bronze_users' AS table_name, (SELECT count(*) FROM bronze_users) AS row_count,
  (SELECT count(*) FROM bronze_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_users)) AS exact_copies,
  (SELECT count(*) FROM bronze_users WHERE user_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT user_id) FROM bronze_users) AS key_count,
  (SELECT count(*) FROM (SELECT user_id FROM bronze_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_drivers' AS table_name, (SELECT count(*) FROM bronze_drivers) AS row_count,
  (SELECT count(*) FROM bronze_drivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_drivers)) AS exact_copies,
  (SELECT count(*) FROM bronze_drivers WHERE driver_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT driver_id) FROM bronze_drivers) AS key_count,
  (SELECT count(*) FROM (SELECT driver_id FROM bronze_drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_address' AS table_name, (SELECT count(*) FROM bronze_address) AS row_count,
  (SELECT count(*) FROM bronze_address) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_address)) AS exact_copies,
  (SELECT count(*) FROM bronze_address WHERE address_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT address_id) FROM bronze_address) AS key_count,
  (SELECT count(*) FROM (SELECT address_id FROM bronze_address WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_restaurants' AS table_name, (SELECT count(*) FROM bronze_restaurants) AS row_count,
  (SELECT count(*) FROM bronze_restaurants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_restaurants)) AS exact_copies,
  (SELECT count(*) FROM bronze_restaurants WHERE resturant_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT resturant_id) FROM bronze_restaurants) AS key_count,
  (SELECT count(*) FROM (SELECT resturant_id FROM bronze_restaurants WHERE resturant_id IS NOT NULL GROUP BY resturant_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_menu' AS table_name, (SELECT count(*) FROM bronze_menu) AS row_count,
  (SELECT count(*) FROM bronze_menu) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_menu)) AS exact_copies,
  (SELECT count(*) FROM bronze_menu WHERE menu_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT menu_id) FROM bronze_menu) AS key_count,
  (SELECT count(*) FROM (SELECT menu_id FROM bronze_menu WHERE menu_id IS NOT NULL GROUP BY menu_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_orders' AS table_name, (SELECT count(*) FROM bronze_orders) AS row_count,
  (SELECT count(*) FROM bronze_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_orders)) AS exact_copies,
  (SELECT count(*) FROM bronze_orders WHERE order_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT order_id) FROM bronze_orders) AS key_count,
  (SELECT count(*) FROM (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_payments' AS table_name, (SELECT count(*) FROM bronze_payments) AS row_count,
  (SELECT count(*) FROM bronze_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_payments)) AS exact_copies,
  (SELECT count(*) FROM bronze_payments WHERE payment_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT payment_id) FROM bronze_payments) AS key_count,
  (SELECT count(*) FROM (SELECT payment_id FROM bronze_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches UNION ALL
SELECT 'bronze_ratings' AS table_name, (SELECT count(*) FROM bronze_ratings) AS row_count,
  (SELECT count(*) FROM bronze_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_ratings)) AS exact_copies,
  (SELECT count(*) FROM bronze_ratings WHERE rating_id IS NULL) AS null_keys,
  (SELECT count(DISTINCT rating_id) FROM bronze_ratings) AS key_count,
  (SELECT count(*) FROM (SELECT rating_id FROM bronze_ratings WHERE rating_id IS NOT NULL GROUP BY rating_id HAVING count(DISTINCT batch_date) >= 2)) AS keys_in_many_batches
