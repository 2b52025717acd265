SELECT journal_id, batch_day AS je_date, logical_acnt,
    CASE
        WHEN logical_acnt IS NULL
            OR logical_acnt NOT IN (SELECT logical_acnt FROM {{gl_rule_matrix}}) THEN 'no_rules'
        WHEN acnt_type IS NULL OR acnt_sub_type IS NULL THEN 'null_account_type'
        ELSE 'no_match'
    END AS cause,
    signed_amount
FROM {{distinct_journal_lines}}
ANTI JOIN {{current_matches}} USING (journal_id)
