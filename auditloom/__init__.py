"""Ingest, validate, profile and investigate cloud audit logs on Apache Spark."""

__version__ = "0.1.0"
