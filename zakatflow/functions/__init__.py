"""Column expressions shared by the operators: money, text, display and ordering."""
