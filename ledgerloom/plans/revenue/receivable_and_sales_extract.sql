SELECT * FROM {{posting_extract}} WHERE acct_type IN ('AR', 'SALES')
