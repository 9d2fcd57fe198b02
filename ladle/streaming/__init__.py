"""Structured Streaming ingestion of the outbox, deliveries and order documents."""
