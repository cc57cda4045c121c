WITH cur_menu AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT menu_id, resturant_id, item_name, price, 'USD' AS currency, batch_date AS load_date FROM bronze_menu WHERE menu_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * EXCLUDE (load_date), load_date AS at_load_date FROM cur_menu
