SELECT job, row_count, coalesce(amount, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'journal_gl_extract' AS job, count(*) AS row_count, sum(activity_amt) AS amount
    FROM {{journal_gl_extract}}
    UNION ALL SELECT 'invoice_detail_for_month', count(*), sum(line_amt)
    FROM {{invoice_detail_for_month}}
    UNION ALL SELECT 'charge_tax_reconciliation', count(*), sum(charge_amount)
    FROM {{charge_tax_reconciliation}}
    UNION ALL SELECT 'asset_liability_position', count(*), sum(net_amount)
    FROM {{asset_liability_position}}
    UNION ALL SELECT 'deferred_revenue_ar_extract', count(*), sum(je_amount)
    FROM {{deferred_revenue_ar_extract}}
    UNION ALL SELECT 'deferred_revenue_release_extract', count(*), sum(je_amount)
    FROM {{deferred_revenue_release_extract}}
    UNION ALL SELECT 'deferred_revenue_waterfall', count(*), sum(amount)
    FROM {{deferred_revenue_waterfall}}
    UNION ALL SELECT 'revenue_by_period', count(*), sum(amount)
    FROM {{revenue_by_period}}
)
