"""Column expressions shared by the cleaning rules and the analyses."""
