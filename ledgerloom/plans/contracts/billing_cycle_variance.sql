SELECT obligation_id, order_id, item_id, contract_id, amount, billing_cycle, transaction_amount,
    cycle_amount, (amount - cycle_amount)::DECIMAL(28, 2) AS difference
FROM {{priced_obligations}}
WHERE cycle_amount <> amount
