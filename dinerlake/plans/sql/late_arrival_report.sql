SELECT batch_date, count(*) AS row_count, count(CAST(CASE WHEN TRY_CAST(order_placed_date AS DECIMAL(38,9)) > -62135596801 AND TRY_CAST(order_placed_date AS DECIMAL(38,9)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(order_placed_date AS DECIMAL(38,9))) AS BIGINT) * 1000000) END AS DATE)) AS timed_rows,
  count(*) FILTER (WHERE CAST(CASE WHEN TRY_CAST(order_placed_date AS DECIMAL(38,9)) > -62135596801 AND TRY_CAST(order_placed_date AS DECIMAL(38,9)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(order_placed_date AS DECIMAL(38,9))) AS BIGINT) * 1000000) END AS DATE) < CAST(batch_date AS DATE)) AS late_rows,
  CAST(max(CASE WHEN CAST(CASE WHEN TRY_CAST(order_placed_date AS DECIMAL(38,9)) > -62135596801 AND TRY_CAST(order_placed_date AS DECIMAL(38,9)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(order_placed_date AS DECIMAL(38,9))) AS BIGINT) * 1000000) END AS DATE) < CAST(batch_date AS DATE) THEN CAST(batch_date AS DATE) - CAST(CASE WHEN TRY_CAST(order_placed_date AS DECIMAL(38,9)) > -62135596801 AND TRY_CAST(order_placed_date AS DECIMAL(38,9)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(order_placed_date AS DECIMAL(38,9))) AS BIGINT) * 1000000) END AS DATE) END) AS INTEGER) AS max_days_late
FROM bronze_orders GROUP BY batch_date
