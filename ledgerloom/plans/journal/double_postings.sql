SELECT journal_id,
    lag(journal_id) OVER series AS earlier_journal_id,
    trans_id, account_id, logical_acnt, activity_amt,
    (batch_day - lag(batch_day) OVER series)::INTEGER AS days_apart
FROM {{distinct_journal_lines}}
WHERE ar_entity_id IS NOT NULL AND logical_acnt IS NOT NULL
    AND cr_dr_ind IS NOT NULL AND activity_amt IS NOT NULL
WINDOW series AS (
    PARTITION BY account_id, ar_entity_id, logical_acnt, cr_dr_ind, activity_amt
    ORDER BY batch_ts, journal_id
)
QUALIFY lag(trans_id) OVER series <> trans_id AND days_apart <= 7
