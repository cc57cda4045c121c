SELECT 'users' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_users WHERE user_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'drivers' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_drivers WHERE driver_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'address' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_address WHERE address_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'restaurants' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_restaurants WHERE resturant_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'menu' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_menu WHERE menu_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'orders' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_orders WHERE order_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'payments' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_payments WHERE payment_id IS NULL GROUP BY batch_date UNION ALL
SELECT 'ratings' AS entity, batch_date, count(*) AS rejected_rows FROM bronze_ratings WHERE rating_id IS NULL GROUP BY batch_date
