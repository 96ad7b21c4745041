"""Topic encoding and decoding, and versions of the main jobs with wire-format input and output."""
