SELECT payment_id, status, amount, CASE WHEN status = 'Failed' THEN '0' ELSE amount END AS fact_amount FROM bronze_payments
