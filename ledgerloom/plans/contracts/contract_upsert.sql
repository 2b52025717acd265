SELECT source, item_id, contract_id, order_id, serial_id, product_code, issue_num, udac,
    transaction_type, transaction_amount, contract_term, created_ts
FROM contract_versions
WHERE status = 'P' AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, item_id ORDER BY contract_id DESC) = 1
