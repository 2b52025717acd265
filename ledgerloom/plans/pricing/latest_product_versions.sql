SELECT product_code, issue_num, v.version,
    date_trunc('month', coalesce(v.gl_revenue_date, v.issue_date))::DATE AS revenue_start,
    v.billing_cycle
FROM product_issues, unnest(versions) AS _(v)
WHERE product_code IS NOT NULL AND issue_num IS NOT NULL
QUALIFY v.version = max(v.version) OVER (PARTITION BY product_code, issue_num)
