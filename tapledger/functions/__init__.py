"""Column expressions shared by the operators, composed entirely of built-in Spark functions."""
