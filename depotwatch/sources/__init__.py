"""Data sources: input tables, and topics backed by Kafka, a table or a folder."""
