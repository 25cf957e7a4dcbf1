"""Structured Streaming jobs.  Every job reads the telemetry log (or the
alert outbox) as a file stream with a declared schema, keeps its own
checkpoint, and writes through an exactly-once file sink or a foreachBatch
writer that is idempotent per micro-batch id."""
