"""Extract order numbers above a cutoff from sales desk text messages."""
