"""Column expressions: zone-free time helpers, message text, guard predicates."""
