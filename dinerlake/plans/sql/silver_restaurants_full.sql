SELECT resturant_id, name, address, translate(phone, '.', '-') AS phone, string_split(address, ' ')[-1] AS pincode, batch_date AS load_date
FROM bronze_restaurants
WHERE batch_date = '2024-03-01'
