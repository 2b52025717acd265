WITH evidence AS {{autorenewal_evidence}}
SELECT obligation_id, exclude_n, source_flag, source_reason
FROM obligations ANTI JOIN evidence USING (obligation_id)
UNION ALL
SELECT obligation_id, 'Y', 'Y', if(source_reason <> '', source_reason || '; ', '') || 'Autorenewal'
FROM obligations SEMI JOIN evidence USING (obligation_id)
