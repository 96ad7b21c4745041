"""Column expressions for text, time, record fields and binary encodings."""
