"""Column and parameter functions shared by the operators."""
