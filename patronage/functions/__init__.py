"""Column expressions shared by the operators (dates, flags, special functions)."""
