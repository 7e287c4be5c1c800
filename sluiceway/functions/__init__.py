"""Column functions for batch and streaming queries. All except the Avro reader use native Spark expressions."""
