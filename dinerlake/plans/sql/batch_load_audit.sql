-- A key's rows in a batch are compared as a sorted list of distinct texts.
WITH sent AS (
  SELECT 'users' AS entity, batch_date, user_id AS key_value, coalesce('=' || CAST(name AS VARCHAR), '-') || '|' || coalesce('=' || CAST(email AS VARCHAR), '-') || '|' || coalesce('=' || CAST(password AS VARCHAR), '-') || '|' || coalesce('=' || CAST(phone AS VARCHAR), '-') AS content FROM bronze_users
  UNION ALL
  SELECT 'drivers' AS entity, batch_date, driver_id AS key_value, coalesce('=' || CAST(name AS VARCHAR), '-') || '|' || coalesce('=' || CAST(email AS VARCHAR), '-') || '|' || coalesce('=' || CAST(state AS VARCHAR), '-') || '|' || coalesce('=' || CAST(city AS VARCHAR), '-') || '|' || coalesce('=' || CAST(phone AS VARCHAR), '-') AS content FROM bronze_drivers
  UNION ALL
  SELECT 'address' AS entity, batch_date, address_id AS key_value, coalesce('=' || CAST(user_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(state AS VARCHAR), '-') || '|' || coalesce('=' || CAST(city AS VARCHAR), '-') || '|' || coalesce('=' || CAST(address AS VARCHAR), '-') AS content FROM bronze_address
  UNION ALL
  SELECT 'restaurants' AS entity, batch_date, resturant_id AS key_value, coalesce('=' || CAST(name AS VARCHAR), '-') || '|' || coalesce('=' || CAST(address AS VARCHAR), '-') || '|' || coalesce('=' || CAST(phone AS VARCHAR), '-') AS content FROM bronze_restaurants
  UNION ALL
  SELECT 'menu' AS entity, batch_date, menu_id AS key_value, coalesce('=' || CAST(resturant_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(item_name AS VARCHAR), '-') || '|' || coalesce('=' || CAST(price AS VARCHAR), '-') AS content FROM bronze_menu
  UNION ALL
  SELECT 'orders' AS entity, batch_date, order_id AS key_value, coalesce('=' || CAST(order_placed_date AS VARCHAR), '-') || '|' || coalesce('=' || CAST(user_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(resturant_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(payment_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(delivery_status AS VARCHAR), '-') || '|' || coalesce('=' || CAST(driver_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(estimated_delivery_time AS VARCHAR), '-') || '|' || coalesce('=' || CAST(delivered_time AS VARCHAR), '-') AS content FROM bronze_orders
  UNION ALL
  SELECT 'payments' AS entity, batch_date, payment_id AS key_value, coalesce('=' || CAST(payment_date AS VARCHAR), '-') || '|' || coalesce('=' || CAST(payment_method AS VARCHAR), '-') || '|' || coalesce('=' || CAST(amount AS VARCHAR), '-') || '|' || coalesce('=' || CAST(status AS VARCHAR), '-') AS content FROM bronze_payments
  UNION ALL
  SELECT 'ratings' AS entity, batch_date, rating_id AS key_value, coalesce('=' || CAST(order_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(user_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(resturant_id AS VARCHAR), '-') || '|' || coalesce('=' || CAST(raitings AS VARCHAR), '-') AS content FROM bronze_ratings
),
batches AS (
  SELECT entity, batch_date, count(*) AS received_rows, count(*) FILTER (WHERE key_value IS NULL) AS null_key_rows
  FROM sent GROUP BY entity, batch_date
),
distinct_rows AS (SELECT DISTINCT * FROM sent),
distinct_counts AS (SELECT entity, batch_date, count(*) AS n FROM distinct_rows GROUP BY entity, batch_date),
sets AS (
  SELECT entity, batch_date, key_value, string_agg(content, ' & ' ORDER BY content) AS contents
  FROM distinct_rows WHERE key_value IS NOT NULL GROUP BY entity, batch_date, key_value
),
compared AS (
  SELECT *, lag(contents) OVER (PARTITION BY entity, key_value ORDER BY batch_date) AS earlier FROM sets
),
changes AS (
  SELECT entity, batch_date,
    count(*) FILTER (WHERE earlier IS NULL) AS new_keys,
    count(*) FILTER (WHERE earlier <> contents) AS changed_keys,
    count(*) FILTER (WHERE earlier = contents) AS unchanged_keys
  FROM compared GROUP BY entity, batch_date
)
SELECT b.entity, b.batch_date, b.received_rows, b.received_rows - d.n AS exact_copies, b.null_key_rows,
  coalesce(c.new_keys, 0) AS new_keys, coalesce(c.changed_keys, 0) AS changed_keys, coalesce(c.unchanged_keys, 0) AS unchanged_keys
FROM batches b JOIN distinct_counts d ON d.entity = b.entity AND d.batch_date = b.batch_date
LEFT JOIN changes c ON c.entity = b.entity AND c.batch_date = b.batch_date
