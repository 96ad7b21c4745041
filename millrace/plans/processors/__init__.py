"""Keyed state with timers: periodic totals, idle alerts, and user-defined folds or processors."""
