SELECT DISTINCT order_id, order_placed_date, user_id, resturant_id, payment_id, delivery_status, driver_id, estimated_delivery_time, delivered_time, batch_date FROM bronze_orders
