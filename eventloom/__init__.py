"""Event archive analytics on Spark: ingest, validate, load, deduplicate and report on hourly activity archives."""
