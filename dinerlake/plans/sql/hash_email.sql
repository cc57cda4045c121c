SELECT user_id, email, md5(email) AS email_hash FROM bronze_users
