"""Warehouse asset definitions and the orchestration that builds and validates them."""
