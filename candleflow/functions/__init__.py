"""Column expressions for timestamps, names, numbers and price barriers."""
