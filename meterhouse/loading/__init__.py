"""Idempotent jobs that load source deliveries into tables."""
