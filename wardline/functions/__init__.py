"""Column expressions: text cleanup, dates, category rules, exact rounding, t distribution."""
