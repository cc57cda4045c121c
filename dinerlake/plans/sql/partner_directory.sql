WITH sent AS (
  SELECT 'restaurant' AS partner_type, resturant_id AS partner_id, name, translate(phone, '.', '-') AS phone,
    string_split(address, ' ')[-1] AS pincode, batch_date AS load_date, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS city
  FROM bronze_restaurants WHERE resturant_id IS NOT NULL
  UNION
  SELECT 'driver', driver_id, name, translate(phone, '.', '-'), NULL, batch_date, state, city
  FROM bronze_drivers WHERE driver_id IS NOT NULL
)
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY partner_type, partner_id ORDER BY load_date DESC) AS rn_ FROM sent
) WHERE rn_ = 1
