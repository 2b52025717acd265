SELECT batch_day AS je_date, journal_id, trans_id,
    concat(
        activity_type,
        if(trim(activity_sub_type, ' ') <> '', '-' || activity_sub_type, ''),
        ':',
        acnt_type,
        ':' || CASE
            WHEN trim(charging_type, ' ') IN ('LFC', 'RCK') THEN trim(charging_type, ' ')
            WHEN trim(product_type, ' ') IN ('B', 'M', 'W', 'Y') THEN 'Print'
            WHEN trim(product_type, ' ') = 'V' THEN 'Digital'
            WHEN trim(product_type, ' ') <> '' THEN product_type
        END
    ) AS description,
    account_id, product_code, issue_num, logical_acnt, acnt_type, acnt_sub_type, charging_type,
    payment_method, reason_code, business_entity, product_type, gl_physical_acnt,
    signed_amount AS activity_amt
FROM {{current_matches}}
WHERE wins AND batch_month = '2024-10'
