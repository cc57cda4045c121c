WITH s AS (SELECT DISTINCT order_id, batch_date, delivery_status FROM bronze_orders WHERE order_id IS NOT NULL),
l AS (SELECT *, lag(delivery_status) OVER w AS previous_status, row_number() OVER w AS n_ FROM s WINDOW w AS (PARTITION BY order_id ORDER BY batch_date))
SELECT order_id, batch_date, delivery_status, previous_status FROM l
WHERE n_ = 1 OR delivery_status IS DISTINCT FROM previous_status
