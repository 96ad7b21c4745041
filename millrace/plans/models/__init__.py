"""Models trained on the order logs. Each is fitted by aggregation and saved as plain tables."""
