SELECT batch_month, account,
    count(*) AS line_count,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS net_amount
FROM {{line_accounts}}
GROUP BY ALL
