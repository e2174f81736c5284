"""Data ingestion and export: raw tables, CSV deliveries and file exports."""
