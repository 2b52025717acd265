SELECT strftime(posting_date, '%Y-%m') AS posting_month, batch_month, logical_acnt,
    count(*) AS line_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS net_amount,
    max(batch_day - posting_date)::INTEGER AS max_days_late
FROM {{distinct_journal_lines}}
WHERE strftime(posting_date, '%Y-%m') < batch_month
GROUP BY ALL
