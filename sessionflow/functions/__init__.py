"""Column expressions: strict JSON event parsing, status rules, JSON rendering."""
