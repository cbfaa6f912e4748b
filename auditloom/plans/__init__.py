"""End-to-end jobs that write files, tables and reports. `queries` runs them on a data folder."""
