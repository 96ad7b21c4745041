"""Interval joins that pair each user's appliance and electronic orders within a time window."""
