SELECT DISTINCT journal_id, rule_id, batch_month, gl_physical_acnt, score AS match_value,
    signed_amount
FROM {{current_matches}}
WHERE wins
