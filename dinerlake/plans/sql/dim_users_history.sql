WITH c AS (SELECT DISTINCT user_id, md5(email) AS email, password, translate(phone, '.', '-') AS phone, string_split(name, ' ')[1] AS first_name, string_split(name, ' ')[2] AS last_name, batch_date FROM bronze_users WHERE user_id IS NOT NULL),
l AS (SELECT *, lag(struct_pack(email, password, phone, first_name, last_name)) OVER (PARTITION BY user_id ORDER BY batch_date) AS prev_,
  struct_pack(email, password, phone, first_name, last_name) AS cur_ FROM c),
v AS (SELECT * FROM l WHERE prev_ IS NULL OR prev_ IS DISTINCT FROM cur_)
SELECT user_id, email, password, phone, first_name, last_name, CAST(batch_date AS DATE) AS valid_from,
  lead(CAST(batch_date AS DATE)) OVER (PARTITION BY user_id ORDER BY batch_date) AS valid_to,
  lead(CAST(batch_date AS DATE)) OVER (PARTITION BY user_id ORDER BY batch_date) IS NULL AS is_current
FROM v
