SELECT menu_id, resturant_id, item_name, CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS price, batch_date FROM bronze_menu
