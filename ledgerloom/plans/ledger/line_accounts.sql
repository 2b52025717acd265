-- Every distinct journal line with the one account that it posts to.
SELECT j.*, w.gl_physical_acnt, coalesce(w.gl_physical_acnt, 'UNASSIGNED') AS account
FROM {{distinct_journal_lines}} j
LEFT JOIN (
    SELECT journal_id, first(gl_physical_acnt ORDER BY rule_id) AS gl_physical_acnt
    FROM {{current_matches}}
    WHERE wins
    GROUP BY journal_id
) w USING (journal_id)
