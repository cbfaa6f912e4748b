"""Baseline models trained on the log, and rankings scored against them. `queries` runs them on a data directory."""
