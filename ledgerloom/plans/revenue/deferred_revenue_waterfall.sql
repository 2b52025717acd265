SELECT sum(trx_amount)::DECIMAL(28, 2) AS amount, due_month AS accounting_period, book, alloc_map,
    product_type, udac, '' AS schedule_status,
    coalesce(l.je_code, '') AS je_code, coalesce(l.source, '') AS source,
    coalesce(l.je_id::VARCHAR, '') AS je_id, coalesce(l.je_period_code, '') AS je_period_code
FROM {{pending_schedule_lines}} l
GROUP BY due_month, book, alloc_map, product_type, udac, l.je_code, l.source, l.je_id,
    l.je_period_code
