WITH cur_menu AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT menu_id, resturant_id, item_name, price, 'USD' AS currency, batch_date AS load_date FROM bronze_menu WHERE menu_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT resturant_id, count(*) AS items, count(CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END) AS priced_items,
  min(CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END) AS min_price, max(CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END) AS max_price,
  avg(CAST(CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS DOUBLE)) AS avg_price
FROM cur_menu GROUP BY resturant_id
