"""Readers for tables, directory trees, gzip files and the JSON envelopes they contain."""
