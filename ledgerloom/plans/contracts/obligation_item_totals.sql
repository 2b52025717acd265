SELECT obligation_id,
    if(serial_id IS NULL, 'OrderItem', if(txn_status_code IS NULL, 'Serial', 'SerialNew'))
        AS link_type,
    amount,
    count(amount) OVER item AS amount_count,
    (sum(amount) OVER item)::DECIMAL(28, 2) AS total_amount,
    (sum(if(amount > 0.01, amount, 0)) OVER item)::DECIMAL(28, 2) AS positive_amount,
    (sum(if(amount = 0.01, amount, 0)) OVER item)::DECIMAL(28, 2) AS penny_amount,
    (sum(if(amount < 0, amount, 0)) OVER item)::DECIMAL(28, 2) AS negative_amount
FROM obligations
WHERE alloc_map = 'O' AND status = 'C'
WINDOW item AS (PARTITION BY product_code, issue_num, udac, order_id, item_id)
