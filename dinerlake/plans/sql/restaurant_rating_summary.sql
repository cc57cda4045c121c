WITH cur_ratings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT rating_id, order_id, user_id, resturant_id, raitings, batch_date AS load_date FROM bronze_ratings WHERE rating_id IS NOT NULL)
  ) WHERE rn_ = 1
)
SELECT resturant_id, count(*) AS ratings, count(CASE WHEN CASE WHEN regexp_matches(trim(raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(raitings) AS DOUBLE) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_matches(trim(raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(raitings) AS DOUBLE) END END) AS valid_ratings, avg(CASE WHEN CASE WHEN regexp_matches(trim(raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(raitings) AS DOUBLE) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_matches(trim(raitings), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(raitings) AS DOUBLE) END END) AS avg_rating
FROM cur_ratings GROUP BY resturant_id
