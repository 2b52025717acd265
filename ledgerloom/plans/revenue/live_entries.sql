SELECT *,
    if(entry_type = 'D', transactional_amt, -transactional_amt) AS signed_transactional,
    if(entry_type = 'D', functional_amt, -functional_amt) AS signed_functional
FROM accounting_entries
WHERE row_deleted = 'N' AND detail_deleted = 'N' AND je_deleted = 'N'
