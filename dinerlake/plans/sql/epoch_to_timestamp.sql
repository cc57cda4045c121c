SELECT order_id, order_placed_date AS raw, CASE WHEN TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(order_placed_date, '.', '') AS BIGINT) // 10) * 1000000) END AS order_placed_date FROM bronze_orders
