"""Column expressions: value-set recoding, date rules, code clean-up and id arithmetic."""
