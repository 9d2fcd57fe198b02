"""Column expressions: calendar parts, money rules, JSON documents and payloads."""
