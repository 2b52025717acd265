SELECT order_group,
    if(sum(amount) < 0, 'Liability', 'Asset') AS position,
    sum(amount)::DECIMAL(28, 2) AS net_amount
FROM {{position_movements}}
GROUP BY order_group
HAVING net_amount <> 0
