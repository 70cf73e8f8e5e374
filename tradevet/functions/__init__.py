"""Column expressions for safe parsing, exact monetary arithmetic and timezone-naive timestamps."""
