SELECT 'users' AS entity, batch_date, CAST(user_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_users WHERE user_id IS NOT NULL) GROUP BY batch_date, user_id HAVING count(*) >= 2 UNION ALL
SELECT 'drivers' AS entity, batch_date, CAST(driver_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_drivers WHERE driver_id IS NOT NULL) GROUP BY batch_date, driver_id HAVING count(*) >= 2 UNION ALL
SELECT 'address' AS entity, batch_date, CAST(address_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_address WHERE address_id IS NOT NULL) GROUP BY batch_date, address_id HAVING count(*) >= 2 UNION ALL
SELECT 'restaurants' AS entity, batch_date, CAST(resturant_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_restaurants WHERE resturant_id IS NOT NULL) GROUP BY batch_date, resturant_id HAVING count(*) >= 2 UNION ALL
SELECT 'menu' AS entity, batch_date, CAST(menu_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_menu WHERE menu_id IS NOT NULL) GROUP BY batch_date, menu_id HAVING count(*) >= 2 UNION ALL
SELECT 'orders' AS entity, batch_date, CAST(order_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_orders WHERE order_id IS NOT NULL) GROUP BY batch_date, order_id HAVING count(*) >= 2 UNION ALL
SELECT 'payments' AS entity, batch_date, CAST(payment_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_payments WHERE payment_id IS NOT NULL) GROUP BY batch_date, payment_id HAVING count(*) >= 2 UNION ALL
SELECT 'ratings' AS entity, batch_date, CAST(rating_id AS BIGINT) AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM bronze_ratings WHERE rating_id IS NOT NULL) GROUP BY batch_date, rating_id HAVING count(*) >= 2
