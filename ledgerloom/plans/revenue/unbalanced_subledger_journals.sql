SELECT je_id, min(je_date) AS je_date,
    count(*) AS entry_count,
    count(*) FILTER (coalesce(entry_type, '') NOT IN ('D', 'C')) AS untyped_entries,
    coalesce(sum(functional_amt) FILTER (entry_type = 'D'), 0)::DECIMAL(28, 2) AS debit_amount,
    coalesce(sum(functional_amt) FILTER (entry_type = 'C'), 0)::DECIMAL(28, 2) AS credit_amount,
    (debit_amount - credit_amount)::DECIMAL(28, 2) AS difference
FROM {{live_entries}}
GROUP BY je_id
HAVING difference <> 0 OR untyped_entries > 0
