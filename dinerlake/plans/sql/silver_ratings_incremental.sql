WITH cur_ratings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date FROM bronze_ratings WHERE rating_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT * FROM cur_ratings
