"""Domain-agnostic DataFrame operations that are robust to data skew."""
