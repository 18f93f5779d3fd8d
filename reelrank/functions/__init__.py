"""Column expressions for value-level logic, with no joins or shuffles."""
