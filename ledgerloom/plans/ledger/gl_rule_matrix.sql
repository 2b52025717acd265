SELECT rule_id, logical_acnt, gl_physical_acnt,
    weights[1] AS acnt_type_weight, weights[2] AS acnt_sub_type_weight,
    weights[3] AS charging_type_weight, weights[4] AS payment_method_weight,
    weights[5] AS reason_code_weight, weights[6] AS deposit_bank_weight,
    weights[7] AS business_entity_weight, weights[8] AS section_category_weight,
    weights[9] AS product_type_weight, weights[10] AS channel_code_weight,
    score
FROM {{rule_pairs}}
WHERE lapses_on > DATE '2024-12-04'
