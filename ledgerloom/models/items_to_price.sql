-- The items that selling_price_model prices, with a naive price to measure it against.
SELECT contract_id, transaction_amount AS actual_amount,
    median(transaction_amount) FILTER (year(created_ts) < 2024) OVER () AS training_median
FROM {{contract_upsert}}
WHERE transaction_amount > 0
QUALIFY year(created_ts) >= 2024
