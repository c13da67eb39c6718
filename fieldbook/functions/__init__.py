"""Column functions and reference tables."""
