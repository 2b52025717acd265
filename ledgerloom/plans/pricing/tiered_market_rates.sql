WITH bounds AS (
    SELECT udac, t.tier, ' to ' AS if_unpriced,
        [12 * min(list_price)::DECIMAL(28, 2), 12 * max(list_price)::DECIMAL(28, 2)] AS numbers
    FROM obligations
    JOIN {{live_prices}} USING (product_code, issue_num, udac)
    JOIN {{live_tiers}} t USING (product_code, issue_num)
    WHERE collection_code = '20241001-20240331' AND ssp_use_flg = 0
        AND product_type NOT IN ('O', 'V')
    GROUP BY udac, t.tier
    UNION ALL
    SELECT udac, tier, NULL, [list_price, list_price]
    FROM {{live_prices}}
    WHERE product_code IS NULL
), printed AS (
    SELECT *, list_transform(numbers, lambda n:
        if(n = 0, '0', if(n < 0, '-', '') || rtrim(trim(abs(n)::VARCHAR, '0'), '.'))) AS texts
    FROM bounds
)
SELECT coalesce(udac || tier, udac, tier) AS rate_key, udac, tier,
    coalesce(if(texts[1] = texts[2], texts[1], texts[1] || ' to ' || texts[2]), if_unpriced) AS rate
FROM printed
