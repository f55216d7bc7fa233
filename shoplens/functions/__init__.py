"""Column expressions and SQL functions shared by the operators."""
