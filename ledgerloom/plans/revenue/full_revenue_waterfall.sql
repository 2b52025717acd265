SELECT * FROM {{deferred_revenue_waterfall}}
UNION ALL
SELECT sum(trx_amount)::DECIMAL(28, 2), posted_month, book, alloc_map, product_type, udac,
    'Posted', coalesce(je_code, ''), coalesce(source, ''), coalesce(je_id::VARCHAR, ''),
    coalesce(je_period_code, '')
FROM {{labelled_schedule_lines}} l
JOIN revenue_items i USING (rev_item_id)
WHERE l.status = 'JE' AND book = 'ASC606_ME' AND i.row_deleted = 'N'
GROUP BY posted_month, book, alloc_map, product_type, udac, je_code, source, je_id, je_period_code
