SELECT driver_id, md5(email) AS email, state, city, translate(phone, '.', '-') AS phone, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name, batch_date AS load_date
FROM bronze_drivers
WHERE batch_date = '2024-03-01'
