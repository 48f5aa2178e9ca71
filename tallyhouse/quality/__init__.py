"""Declared checks, business rules, referential integrity, quarantine and fault injection."""
