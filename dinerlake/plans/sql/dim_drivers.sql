WITH cur_drivers AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT driver_id, md5(email) AS email, state, city, translate(phone, '.', '-') AS phone, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name, batch_date AS load_date FROM bronze_drivers WHERE driver_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * EXCLUDE (load_date), load_date AS at_load_date FROM cur_drivers
