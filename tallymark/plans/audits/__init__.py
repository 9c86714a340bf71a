"""Jobs that audit the ledger against the log or write a repaired ledger."""
