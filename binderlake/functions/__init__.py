"""Column expressions. All use only built-in Spark functions and never raise on malformed values."""
