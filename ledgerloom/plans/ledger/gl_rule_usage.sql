WITH per_line AS (
    SELECT rule_id, journal_id, batch_day, signed_amount, bool_or(wins) AS won
    FROM {{current_matches}}
    GROUP BY ALL
)
SELECT rule_id, logical_acnt, gl_physical_acnt,
    count(journal_id) AS matched_lines,
    count(*) FILTER (won) AS won_lines,
    coalesce(sum(signed_amount) FILTER (won), 0)::DECIMAL(28, 2) AS won_amount,
    max(batch_day) FILTER (won) AS last_won,
    if(won_lines > 0, 'used', if(matched_lines > 0, 'shadowed', 'unused')) AS verdict
FROM (SELECT DISTINCT rule_id, logical_acnt, gl_physical_acnt FROM {{gl_rule_matrix}})
LEFT JOIN per_line USING (rule_id)
GROUP BY rule_id, logical_acnt, gl_physical_acnt
