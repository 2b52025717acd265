WITH versions AS (
    SELECT DISTINCT * FROM contract_versions
), links AS (
    SELECT obligation_id, contract_id, v.status
    FROM obligations JOIN versions v USING (source, order_id, item_id)
    WHERE source = 'SFDC'
    UNION ALL
    SELECT obligation_id, contract_id, v.status
    FROM obligations JOIN versions v USING (source, serial_id)
    WHERE source = 'KGEN'
    UNION ALL
    SELECT obligation_id, contract_id, v.status
    FROM obligations o JOIN versions v USING (source, product_code, issue_num, item_id, udac)
    WHERE source = 'KGEN' AND o.serial_id IS NULL
), supported AS (
    SELECT obligation_id, source, amount,
        count(l.contract_id) AS version_count,
        max(l.contract_id) FILTER (l.status = 'P') AS contract_id
    FROM obligations o
    LEFT JOIN links l USING (obligation_id)
    WHERE o.status = 'C' AND source IN ('KGEN', 'SFDC')
    GROUP BY ALL
)
SELECT obligation_id, s.source, amount,
    CASE
        WHEN version_count = 0 THEN 'no_contract'
        WHEN contract_id IS NULL THEN 'not_processed'
        WHEN transaction_type = 'C' OR status_name = 'Completed - Cancelled' THEN 'cancelled'
    END AS finding,
    version_count, contract_id
FROM supported s
LEFT JOIN versions USING (contract_id)
WHERE finding IS NOT NULL
