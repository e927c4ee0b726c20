"""Column expressions: numeric text, seeded hash draws, vector text and network math."""
