"""Column expressions: safe arithmetic, growth, distribution functions."""
