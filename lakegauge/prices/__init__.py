"""Schema, quality rules, ingestion and monitoring for the shelf price feed."""
