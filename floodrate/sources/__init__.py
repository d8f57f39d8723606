"""I/O: schema-validated readers, sinks, file directories and tables written in incremental batches."""
