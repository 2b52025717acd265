SELECT * EXCLUDE (source, activity_type) FROM (
    SELECT je_code, je_id, strftime(e.je_date, '%Y%m%d') AS je_date,
        acct_str[1:5] AS business_unit, acct_str[7:11] AS gl_account, e.book,
        coalesce(i.udac, '') AS udac, i.status AS item_status, source, activity_type,
        sum(signed_functional)::DECIMAL(28, 2) AS amount
    FROM {{live_entries}} e
    JOIN revenue_items i USING (rev_item_id)
    WHERE e.book = 'STD' AND acct_type = 'SALES' AND strftime(e.je_date, '%Y-%m') = '2024-10'
        AND period_code IS NOT NULL AND i.row_deleted = 'N' AND activity_type IS NOT NULL
    GROUP BY ALL
)
