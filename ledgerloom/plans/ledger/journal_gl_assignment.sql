SELECT batch_day AS je_date, trans_id, journal_id, logical_acnt, acnt_type, acnt_sub_type,
    charging_type, payment_method, reason_code, deposit_bank, business_entity, section_category,
    product_type, channel_code, signed_amount AS activity_amt, score AS match_value,
    gl_physical_acnt
FROM {{current_matches}}
WHERE gl_physical_acnt = '12125' AND batch_month = '2024-05'
QUALIFY rank() OVER (PARTITION BY journal_id ORDER BY score DESC) = 1
