"""Readers and writers for file-based tables, the claims database and the Kafka topic."""
