"""Column expressions: text cells, trial lists."""
