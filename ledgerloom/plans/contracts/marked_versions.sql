SELECT DISTINCT *
FROM contract_versions
WHERE source = 'KGEN' AND (batch_prog_id = 'BCUPDT' OR autorenew_ind = 'Y' OR autorenew = 'A')
