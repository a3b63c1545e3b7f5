"""Column expressions: text analysis, value formatting, typed JSON reads and XML."""
