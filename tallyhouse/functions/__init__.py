"""Reusable column expressions for the shop's business rules. All run natively in the JVM."""
