"""Column expressions using only built-in Spark functions. None raises on malformed input unless documented."""
