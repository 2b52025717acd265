-- Directory sales of the newer system, with their latest live contract and issue versions.
SELECT o.*, billing_cycle, contract_id, transaction_amount,
    (transaction_amount::DECIMAL(28, 2) * billing_cycle)::DECIMAL(28, 2) AS cycle_amount
FROM {{dated_obligations}} o
JOIN {{latest_product_versions}} USING (product_code, issue_num)
JOIN (
    SELECT order_id, item_id, contract_id, transaction_amount
    FROM contract_versions
    WHERE source = 'SFDC' AND status = 'P' AND is_coupon IS NULL AND transaction_type <> 'C'
        AND transaction_amount <> 0 AND status_name <> 'Completed - Cancelled'
        AND created_ts <= TIMESTAMP '2022-11-30'
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY contract_id DESC) = 1
) USING (order_id, item_id)
WHERE alloc_map = 'O' AND status = 'C' AND source = 'SFDC' AND product_type = 'Y'
    AND is_coupon IS NULL AND (txn_status_code IS NULL OR txn_status_code = 'NO')
    AND amount > 0.01 AND created_ts <= TIMESTAMP '2022-11-30'
