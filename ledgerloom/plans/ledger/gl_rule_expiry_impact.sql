WITH resolved AS (
    SELECT journal_id, logical_acnt, signed_amount,
        coalesce(first(gl_physical_acnt ORDER BY score DESC, rule_id)
            FILTER (lapses_on > DATE '2024-06-01'), 'UNASSIGNED') AS old_account,
        coalesce(first(gl_physical_acnt ORDER BY score DESC, rule_id)
            FILTER (lapses_on > DATE '2024-12-04'), 'UNASSIGNED') AS new_account
    FROM {{rule_matches}}
    GROUP BY ALL
)
SELECT logical_acnt, old_account, new_account,
    count(*) AS line_count,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS moved_amount
FROM resolved
WHERE old_account <> new_account
GROUP BY ALL
