"""Column expressions for parsing text, dates and numbers in education data."""
