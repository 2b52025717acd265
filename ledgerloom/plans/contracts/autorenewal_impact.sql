SELECT try_cast(regexp_extract(revenue_start, '^[0-9]{4}') AS INTEGER) AS revenue_year, link_type,
    count(*) AS obligation_count,
    count(DISTINCT order_code) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS excluded_amount
FROM obligations
JOIN (SELECT DISTINCT obligation_id, link_type FROM {{autorenewal_evidence}}) USING (obligation_id)
GROUP BY ALL
