WITH s AS (SELECT DISTINCT payment_id, batch_date, status FROM bronze_payments WHERE payment_id IS NOT NULL),
l AS (SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS n_ FROM s WINDOW w AS (PARTITION BY payment_id ORDER BY batch_date))
SELECT payment_id, batch_date, status, previous_status FROM l
WHERE n_ = 1 OR status IS DISTINCT FROM previous_status
