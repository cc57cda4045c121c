SELECT user_id, phone, translate(phone, '.', '-') AS normalized_phone FROM bronze_users
