SELECT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date
FROM bronze_ratings
WHERE batch_date = '2024-03-01'
