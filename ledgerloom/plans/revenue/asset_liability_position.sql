SELECT max(period_code) AS thru_period, order_group,
    if(sum(amount) < 0, 'Liability', 'Asset') AS position,
    sum(amount)::DECIMAL(28, 2) AS net_amount
FROM {{position_movements}}
WHERE 12 * fiscal_year::BIGINT + period_month <= 12 * 2024 + 7
GROUP BY order_group
HAVING net_amount <> 0
