"""Column expressions for readings, timestamps, depths and identifiers. None of them use Python UDFs."""
