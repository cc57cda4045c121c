SELECT user_id AS id, name AS names, email, password, phone, batch_date FROM bronze_users
