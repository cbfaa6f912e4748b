"""Investigation queries over audit events. The modules take DataFrames; `queries` runs them on a data folder."""
