"""Column expressions: time arithmetic, keys, payload parsing and option pricing."""
