"""Streaming jobs that update results as records and files arrive. `queries` runs them on a data folder."""
