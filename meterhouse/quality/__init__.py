"""Data quality: declarative checks and audits of source deliveries and derived tables."""
