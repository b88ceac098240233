"""Structured Streaming forms of the dataflow: stateless alerting and
quarantine, and the keyed twin state kept across micro-batches."""
