"""Data sources and table storage: exports, databases, text dumps and the warehouse."""
