"""Column expressions shared by the operators: time parts, calendars, rounding."""
