-- Every rule with each of its priority records, whether in force or not.
SELECT *,
    list_sum(list_transform(cells, lambda cell, i: if(cell = '*', 0, weights[i]))) AS score
FROM (
    SELECT r.* EXCLUDE (priorities),
        if(r.effective_to IS NULL OR p.effective_to IS NULL, NULL,
            least(r.effective_to, p.effective_to)) AS lapses_on,
        [r.acnt_type, r.acnt_sub_type, r.charging_type, r.payment_method, r.reason_code,
            r.deposit_bank, r.business_entity, r.section_category, r.product_type, r.channel_code]
            AS cells,
        list_transform(
            [p.acnt_type, p.acnt_sub_type, p.charging_type, p.payment_method, p.reason_code,
                p.deposit_bank, p.business_entity, p.section_category, p.product_type,
                p.channel_code],
            lambda priority: if(priority <> 0, pow(2, 10 - priority), 0)
        ) AS weights
    FROM gl_rules r, unnest(r.priorities) AS _(p)
)
