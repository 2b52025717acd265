SELECT * FROM {{posting_extract}} WHERE acct_type = 'DR' AND je_type = 'AR-UNEARNED'
