"""Readers and writers for the service's tables, logs and documents."""
