WITH customers AS (
    SELECT rev_item_id, min(g.ext_id) AS customer
    FROM revenue_items, unnest(group_links) AS _(g)
    WHERE g.group_type = 'C' AND g.link_deleted = 'N' AND g.group_deleted = 'N'
    GROUP BY rev_item_id
), revenues AS (
    SELECT e.book, fiscal_year, period_month, coalesce(customer, 'UNK') AS customer_id,
        coalesce(sum(-signed_functional), 0)::DECIMAL(28, 2) AS revenue
    FROM {{live_entries}} e
    JOIN revenue_items i USING (rev_item_id)
    LEFT JOIN customers USING (rev_item_id)
    WHERE acct_type = 'SALES' AND period_deleted = 'N' AND i.row_deleted = 'N'
    GROUP BY ALL
)
SELECT book, fiscal_year, period_month, customer_id,
    (rank() OVER (same_period ORDER BY revenue DESC))::INTEGER AS place,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER same_period, 0)::DOUBLE AS share
FROM revenues
WINDOW same_period AS (PARTITION BY book, fiscal_year, period_month)
QUALIFY place <= 10
