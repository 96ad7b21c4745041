"""Price totals per product and time window."""
