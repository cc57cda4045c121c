SELECT user_id, name, email, regexp_replace(password, '@', '', 'g') AS password, phone, batch_date FROM bronze_users
