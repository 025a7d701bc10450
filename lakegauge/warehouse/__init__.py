"""Table definitions and idempotent loads for the metrics warehouse."""
