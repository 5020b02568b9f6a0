"""Column expressions shared by the operators: JSON typing, ids and wire times."""
