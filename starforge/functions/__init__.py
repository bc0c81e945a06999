"""Column-level functions: surrogate keys, lenient parsing and calendar attributes."""
