WITH sides AS (
    SELECT coalesce(e.element_id, l.entity_id) AS id,
        e.element_id IS NOT NULL AS has_element,
        count(l.line_id) AS line_count,
        coalesce(e.cr_dr_amt, 0) AS element_amount,
        coalesce(sum(l.line_amt), 0)::DECIMAL(28, 2) AS invoiced_amount
    FROM (SELECT * FROM ar_elements WHERE cr_dr_type IN ('CHG', 'ADJ')) e
    FULL JOIN {{current_invoice_lines}} l ON l.entity_id = e.element_id
    GROUP BY ALL
)
SELECT id AS element_id,
    CASE
        WHEN line_count = 0 THEN 'not_invoiced'
        WHEN NOT has_element THEN 'no_element'
        WHEN invoiced_amount <> element_amount THEN 'amount_differs'
    END AS finding,
    line_count, element_amount, invoiced_amount,
    (invoiced_amount - element_amount)::DECIMAL(28, 2) AS difference
FROM sides
WHERE id IS NOT NULL AND finding IS NOT NULL
