"""Jobs that read and append to the offset ledger and derive start offsets from it."""
