"""Column expressions shared by the operators: exact money arithmetic, dates and regression."""
