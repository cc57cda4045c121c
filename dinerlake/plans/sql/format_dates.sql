SELECT order_id, strftime(CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END, '%d-%m-%Y %H:%M:%S') AS order_placed_date, strftime(TRY_CAST(batch_date AS DATE), '%d-%m-%Y') AS batch_date FROM bronze_orders
