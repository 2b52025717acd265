SELECT product_code, issue_num, p.udac, p.tier, p.list_price
FROM product_issues, unnest(prices) AS _(p)
WHERE p.isdeleted = 0
