"""All-time price totals per product or buyer."""
