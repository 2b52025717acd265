WITH billed AS (
    SELECT journal_id::VARCHAR AS reference, batch_day, -signed_amount AS amount
    FROM {{distinct_journal_lines}}
    WHERE logical_acnt = 'UNBILLED' AND product_type IN ('V', 'R', 'H', 'S')
), taken AS (
    SELECT split_part(code, '.', 1) AS reference, count(*) AS items, sum(original_amount) AS amount
    FROM revenue_items
    WHERE book = 'STD' AND source = 'KGEN' AND row_deleted = 'N' AND code IS NOT NULL
    GROUP BY ALL
)
SELECT reference,
    CASE
        WHEN items IS NULL THEN 'not_in_subledger'
        WHEN batch_day IS NULL THEN 'not_in_billing'
        WHEN coalesce(billed.amount, 0) <> coalesce(taken.amount, 0) THEN 'amount_differs'
    END AS finding,
    batch_day, coalesce(items, 0) AS item_count, coalesce(billed.amount, 0) AS billing_amount,
    coalesce(taken.amount, 0)::DECIMAL(28, 2) AS subledger_amount
FROM billed FULL JOIN taken USING (reference)
WHERE finding IS NOT NULL
