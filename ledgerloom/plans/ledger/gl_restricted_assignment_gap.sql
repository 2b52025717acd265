SELECT batch_month, account,
    count(*) AS line_count,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS amount
FROM {{line_accounts}}
WHERE journal_id IN (SELECT journal_id FROM {{current_matches}} WHERE gl_physical_acnt = '12125')
GROUP BY ALL
