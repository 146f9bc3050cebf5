"""Column expressions shared by the operators: time, payload parsing, ids."""
