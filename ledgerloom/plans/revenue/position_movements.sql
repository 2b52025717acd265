SELECT left(rtrim(g.ext_id, ' '), -4) AS order_group, fiscal_year, period_month, period_code,
    coalesce(
        CASE entry_type WHEN 'D' THEN transactional_amt WHEN 'C' THEN -transactional_amt END, 0
    ) AS amount
FROM accounting_entries
JOIN (SELECT rev_item_id, unnest(group_links) AS g FROM revenue_items WHERE row_deleted = 'N')
    USING (rev_item_id)
WHERE book_no = 5
    AND acct_str IN (
        'DS810-23410-9000-999999-00000-000000000000000',
        'DS810-23435-9000-000000-00000-000000000000000'
    )
    AND row_deleted = 'N' AND je_deleted = 'N' AND period_deleted = 'N'
    AND g.group_type = 'O' AND g.status = 'A' AND g.link_deleted = 'N' AND g.group_deleted = 'N'
