"""Column expressions shared by the operators: time parsing, store paths, JSON typing."""
