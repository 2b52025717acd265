WITH lines AS (
    SELECT j.*,
        coalesce(state_abbr, 'UNK') AS cust_state, coalesce(community_name, 'UNK') AS cust_city
    FROM {{distinct_journal_lines}} j
    JOIN billing_accounts USING (account_id)
    WHERE is_charge OR is_tax
)
SELECT batch_month,
    CASE grouping(cust_state, cust_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'month' END
        AS level,
    cust_state, cust_city,
    coalesce(sum(-signed_amount) FILTER (is_charge), 0)::DECIMAL(28, 2) AS charge_amount,
    coalesce(sum(-signed_amount) FILTER (is_tax), 0)::DECIMAL(28, 2) AS tax_amount,
    tax_amount::DOUBLE / nullif(charge_amount, 0)::DOUBLE AS effective_rate
FROM lines
GROUP BY batch_month, ROLLUP (cust_state, cust_city)
