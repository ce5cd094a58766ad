"""Column expressions for dates, text parsing, encodings, digests and boundary lookups."""
