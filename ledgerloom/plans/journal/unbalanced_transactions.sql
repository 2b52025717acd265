SELECT trans_id,
    min(batch_day) AS first_day,
    count(*) AS line_count,
    count(*) FILTER (activity_amt IS NULL OR coalesce(cr_dr_ind, '') NOT IN ('DR', 'CR'))
        AS bad_lines,
    coalesce(sum(activity_amt) FILTER (is_debit), 0)::DECIMAL(28, 2) AS debit_amount,
    coalesce(sum(activity_amt) FILTER (NOT is_debit), 0)::DECIMAL(28, 2) AS credit_amount,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS difference
FROM {{distinct_journal_lines}}
GROUP BY trans_id
HAVING difference <> 0 OR bad_lines > 0
