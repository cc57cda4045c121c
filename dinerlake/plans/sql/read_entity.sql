SELECT rating_id, order_id, user_id, resturant_id, raitings, batch_date FROM bronze_ratings
