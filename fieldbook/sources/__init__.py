"""Readers, writers, JDBC, object storage and catalog helpers."""
