-- Every distinct journal line with every rule pair that matches it, whether in force or not.
SELECT j.*, r.rule_id, r.gl_physical_acnt, r.score, r.lapses_on
FROM {{distinct_journal_lines}} j
JOIN {{rule_pairs}} r USING (logical_acnt)
WHERE j.acnt_type IS NOT NULL AND j.acnt_sub_type IS NOT NULL
    AND r.acnt_type IN ('*', j.acnt_type)
    AND r.acnt_sub_type IN ('*', j.acnt_sub_type)
    AND r.charging_type IN ('*', coalesce(j.charging_type, 'NULL'))
    AND r.payment_method IN ('*', coalesce(j.payment_method, 'NULL'))
    AND r.reason_code IN ('*', coalesce(j.reason_code, 'NULL'))
    AND r.deposit_bank IN ('*', coalesce(j.deposit_bank, 'NULL'))
    AND r.business_entity IN ('*', coalesce(j.business_entity, 'NULL'))
    AND r.section_category IN ('*', coalesce(j.section_category, 'NULL'))
    AND r.product_type IN ('*', coalesce(j.product_type, 'NULL'))
    AND r.channel_code IN ('*', coalesce(j.channel_code, 'NULL'))
