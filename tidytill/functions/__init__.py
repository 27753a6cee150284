"""Column expressions for row-level rules on invoice lines."""
