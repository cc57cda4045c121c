SELECT payment_id, payment_date AS raw, CASE WHEN TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10) * 1000000) END AS reference_ts, CASE WHEN TRY_CAST(payment_date AS DECIMAL(38,9)) > -62135596801 AND TRY_CAST(payment_date AS DECIMAL(38,9)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(payment_date AS DECIMAL(38,9))) AS BIGINT) * 1000000) END AS plain_ts FROM bronze_payments
