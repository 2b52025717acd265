SELECT batch_day, logical_acnt,
    count(*) AS line_count,
    coalesce(sum(activity_amt) FILTER (is_debit), 0)::DECIMAL(28, 2) AS debit_amount,
    coalesce(sum(activity_amt) FILTER (NOT is_debit), 0)::DECIMAL(28, 2) AS credit_amount,
    max(journal_id) AS last_journal_id
FROM {{distinct_journal_lines}}
GROUP BY ALL
