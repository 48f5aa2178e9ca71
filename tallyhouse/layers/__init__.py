"""Warehouse transformations: staging rules, marts and the denormalized order line fact table."""
