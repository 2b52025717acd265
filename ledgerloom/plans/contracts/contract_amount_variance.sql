SELECT obligation_id, transaction_date, order_id, item_id, revenue_start, revenue_end,
    product_type, amount, txn_status_code, life_in_31sts / 31 AS life_months, billing_cycle,
    transaction_amount, cycle_amount, life_months * transaction_amount::DOUBLE AS life_amount
FROM {{obligation_lives}}
WHERE start_date BETWEEN DATE '2022-07-01' AND DATE '2022-09-30'
    AND life_in_31sts * transaction_amount::DECIMAL(28, 2) <> 31 * amount::DECIMAL(28, 2)
