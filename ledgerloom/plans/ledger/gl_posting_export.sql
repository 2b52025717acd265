SELECT je_date, business_entity,
    (row_number() OVER (
        PARTITION BY je_date, business_entity ORDER BY gl_physical_acnt NULLS FIRST, description
    ))::INTEGER AS line_no,
    gl_physical_acnt, description,
    count(*) AS source_lines,
    sum(greatest(activity_amt, 0))::DECIMAL(28, 2) AS debit_amount,
    sum(greatest(-activity_amt, 0))::DECIMAL(28, 2) AS credit_amount
FROM {{journal_gl_extract}}
GROUP BY je_date, business_entity, gl_physical_acnt, description
