"""Column expressions for timestamps, formulas and packed counter sets."""
