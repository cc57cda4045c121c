WITH s AS (SELECT DISTINCT menu_id, batch_date, price FROM bronze_menu WHERE menu_id IS NOT NULL),
l AS (SELECT *, lag(price) OVER w AS previous_price, row_number() OVER w AS n_ FROM s WINDOW w AS (PARTITION BY menu_id ORDER BY batch_date))
SELECT menu_id, batch_date, price, previous_price FROM l
WHERE n_ = 1 OR price IS DISTINCT FROM previous_price
