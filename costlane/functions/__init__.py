"""Column expressions for money arithmetic, calendar months and JSON type conversion."""
