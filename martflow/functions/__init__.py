"""Column expressions shared by the operators: value checks, tokens, text layouts."""
