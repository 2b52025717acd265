SELECT journal_id, batch_day AS je_date, logical_acnt,
    count(*) AS pair_count,
    count(DISTINCT rule_id) AS rule_count,
    list_sort(list_distinct(list(gl_physical_acnt))) AS accounts,
    (sum(signed_amount) - max(signed_amount))::DECIMAL(28, 2) AS overstated_amount
FROM {{current_matches}}
WHERE wins
GROUP BY ALL
HAVING count(*) > 1
