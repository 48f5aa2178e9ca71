"""Idempotent loads into stored tables: upserts, window reloads and incremental ingestion."""
