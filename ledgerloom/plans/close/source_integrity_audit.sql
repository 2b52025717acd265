WITH relations(relation, parent) AS (
    VALUES ('journal_lines.account_id', 'accounts'), ('invoice_lines.account_id', 'accounts'),
        ('journal_lines.ar_entity_id', 'elements'), ('invoice_lines.entity_id', 'elements'),
        ('ar_elements.taxable_element_id', 'elements'), ('invoice_lines.file_seq_num', 'files'),
        ('forecast_lines.rev_item_id', 'items'), ('accounting_entries.rev_item_id', 'items'),
        ('accounting_entries.forecast_line_id', 'schedule')
), children(relation, id, is_row) AS (
    SELECT 'journal_lines.account_id', account_id, true FROM journal_lines
    UNION ALL SELECT 'invoice_lines.account_id', account_id, true FROM invoice_lines
    UNION ALL SELECT 'journal_lines.ar_entity_id', ar_entity_id, true FROM journal_lines
    UNION ALL SELECT 'invoice_lines.entity_id', entity_id, true FROM invoice_lines
    UNION ALL SELECT 'ar_elements.taxable_element_id', taxable_element_id, true FROM ar_elements
    UNION ALL SELECT 'invoice_lines.file_seq_num', file_seq_num, true FROM invoice_lines
    UNION ALL SELECT 'forecast_lines.rev_item_id', rev_item_id, true FROM forecast_lines
    UNION ALL SELECT 'accounting_entries.rev_item_id', rev_item_id, true FROM accounting_entries
    UNION ALL SELECT 'accounting_entries.forecast_line_id', forecast_line_id, true
    FROM accounting_entries
), parents(parent, id) AS (
    SELECT 'accounts', account_id FROM billing_accounts
    UNION SELECT 'elements', element_id FROM ar_elements
    UNION SELECT 'files', file_seq_num FROM invoice_files
    UNION SELECT 'items', rev_item_id FROM revenue_items
    UNION SELECT 'schedule', forecast_line_id FROM forecast_lines
)
SELECT relation,
    count(is_row) AS child_rows,
    count(is_row) - count(c.id) AS null_rows,
    count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
    count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys
FROM relations r
LEFT JOIN children c USING (relation)
LEFT JOIN parents p ON p.parent = r.parent AND p.id = c.id
GROUP BY relation
