"""Jobs that map billing journal lines to general-ledger accounts."""
