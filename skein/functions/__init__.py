"""Column-expression helpers: tokenizing, number text, string functions, user functions."""
