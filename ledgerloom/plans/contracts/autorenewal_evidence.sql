WITH candidates AS (
    SELECT *,
        (sum(amount) OVER item)::DECIMAL(28, 2) AS total_amount,
        (sum(if(amount > 0.01, amount, 0)) OVER item)::DECIMAL(28, 2) AS positive_amount,
        (sum(if(amount = 0.01, amount, 0)) OVER item)::DECIMAL(28, 2) AS penny_amount,
        (sum(if(amount < 0, amount, 0)) OVER item)::DECIMAL(28, 2) AS negative_amount
    FROM obligations
    SEMI JOIN {{orders_active_in_year}} USING (obligation_id)
    WHERE exclude_n IS NULL AND product_type = 'Y' AND source = 'KGEN'
        AND (is_coupon IS NULL OR is_coupon = 'N')
    WINDOW item AS (PARTITION BY product_code, issue_num, udac, order_id, item_id)
    QUALIFY total_amount <> 0
), marked AS {{marked_versions}}, links AS (
    SELECT obligation_id, contract_id,
        if(txn_status_code IS NULL, 'Serial', 'SerialNew') AS link_type
    FROM candidates JOIN marked USING (serial_id)
    UNION ALL
    SELECT obligation_id, max(contract_id), 'OrderItem'
    FROM candidates c JOIN marked v USING (product_code, issue_num, item_id, udac)
    WHERE c.serial_id IS NULL AND v.status = 'P' AND v.created_ts <= TIMESTAMP '2024-12-31'
    GROUP BY obligation_id
)
SELECT obligation_id, contract_id, link_type, c.product_code, c.issue_num, c.order_id, c.item_id,
    c.udac, amount, total_amount, positive_amount, penny_amount, negative_amount,
    transaction_amount, contract_term, v.status AS contract_status
FROM links
JOIN candidates c USING (obligation_id)
JOIN marked v USING (contract_id)
