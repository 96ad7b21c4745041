"""Late-arriving orders: detection, grace period sizing and correction of totals."""
