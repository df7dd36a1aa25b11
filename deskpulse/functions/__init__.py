"""Column expressions shared by the call and ticket operators."""
