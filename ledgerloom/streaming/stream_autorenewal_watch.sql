WITH watched AS (
    SELECT * FROM obligations
    WHERE source = 'KGEN' AND product_type = 'Y' AND alloc_map = 'O' AND status = 'C'
        AND exclude_n IS NULL AND (is_coupon IS NULL OR is_coupon = 'N')
), marked AS {{marked_versions}}, hits AS (
    SELECT obligation_id, amount, contract_id, v.created_ts
    FROM watched JOIN marked v USING (serial_id)
    UNION ALL
    SELECT obligation_id, amount, contract_id, v.created_ts
    FROM watched o JOIN marked v USING (product_code, issue_num, item_id, udac)
    WHERE o.serial_id IS NULL AND v.status = 'P'
)
SELECT obligation_id, amount, count(*) AS hit_count, min(created_ts) AS first_marked_ts,
    max(contract_id) AS latest_contract_id
FROM hits
GROUP BY ALL
