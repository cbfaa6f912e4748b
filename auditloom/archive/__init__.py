"""Listing, completeness checks, data quality and profiling for log files. `queries` runs these on a data folder."""
