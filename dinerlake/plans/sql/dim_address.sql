WITH cur_address AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT address_id, user_id, state, city, address, string_split(address, ' ')[-1] AS pin_code, batch_date AS load_date FROM bronze_address WHERE address_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * EXCLUDE (load_date), load_date AS at_load_date FROM cur_address
