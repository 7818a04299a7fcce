"""The purchase ledger and its corrections: the current state and version history of each purchase."""
