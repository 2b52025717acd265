SELECT product_code, issue_num, t.tier
FROM product_issues, unnest(tiers) AS _(t)
WHERE t.isdeleted = 0
