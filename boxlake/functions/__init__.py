"""Column expressions and skew-safe DataFrame helpers shared by the operators."""
