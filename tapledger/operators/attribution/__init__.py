"""Purchase-to-session attribution under the interval or sequence policy, and joins to the purchase ledger."""
