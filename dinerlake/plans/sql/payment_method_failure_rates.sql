WITH cur_payments AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_date DESC) AS rn_
    FROM (SELECT DISTINCT payment_id, CASE WHEN TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10 BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((TRY_CAST(replace(payment_date, '.', '') AS BIGINT) // 10) * 1000000) END AS payment_date, payment_method, amount, status, 'USD' AS currency, batch_date AS load_date FROM bronze_payments WHERE payment_id IS NOT NULL)
  ) WHERE rn_ = 1
),
fact_payments AS (
  SELECT payment_id, payment_date, payment_method, CASE WHEN status = 'Failed' THEN '0' ELSE amount END AS amount, status, currency, load_date AS at_load_date FROM cur_payments
)
SELECT payment_method, count(*) AS payments, count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE status = 'Declined') AS declined,
  (count(*) FILTER (WHERE status = 'Failed') + count(*) FILTER (WHERE status = 'Declined')) / count(*) AS failure_share
FROM fact_payments GROUP BY payment_method
