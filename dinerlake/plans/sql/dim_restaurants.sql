WITH cur_restaurants AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY resturant_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT resturant_id, name, address, translate(phone, '.', '-') AS phone, string_split(address, ' ')[-1] AS pincode, batch_date AS load_date FROM bronze_restaurants WHERE resturant_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * EXCLUDE (load_date), load_date AS at_load_date FROM cur_restaurants
