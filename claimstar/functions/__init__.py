"""Column expressions for parsing and normalizing raw strings: missing values, placeholders, dates, amounts, headers."""
