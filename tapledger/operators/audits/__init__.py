"""Data quality audits that validate attribution assumptions and detect dropped or double-counted records."""
