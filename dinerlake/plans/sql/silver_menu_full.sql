SELECT menu_id, resturant_id, item_name, price, 'USD' AS currency, batch_date AS load_date
FROM bronze_menu
WHERE batch_date = '2024-03-01'
