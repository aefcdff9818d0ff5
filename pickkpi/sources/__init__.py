"""Readers and writers: every read declares its schema, every write is a Spark job."""
