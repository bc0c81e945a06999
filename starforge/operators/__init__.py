"""Generic DataFrame operators: de-duplication, type-2 history, keyed merges,
data-quality checks, column contracts and star-schema reporting."""
