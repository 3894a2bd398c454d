"""Column expressions for parsing and interpreting raw values.

All expressions use built-in Spark functions, never raise on malformed input, and are independent
of the session time zone and ANSI mode.
"""
