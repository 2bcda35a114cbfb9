"""Generic DataFrame operators, parameterized by keys and columns and designed for skewed keys."""
