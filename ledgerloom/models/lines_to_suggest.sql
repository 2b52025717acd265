-- The lines that gl_account_suggestion lists, with a naive suggestion to measure it against.
SELECT journal_id, gl_physical_acnt AS rule_account,
    mode(gl_physical_acnt) FILTER (batch_month < '2024-10') OVER (PARTITION BY logical_acnt)
        AS commonest_account,
    min(batch_month) OVER (
        PARTITION BY logical_acnt, acnt_type, acnt_sub_type, charging_type, payment_method,
            reason_code, deposit_bank, business_entity, section_category, product_type, channel_code
    ) >= '2024-10' AS is_unseen
FROM {{line_accounts}}
QUALIFY gl_physical_acnt IS NULL OR batch_month >= '2024-10'
