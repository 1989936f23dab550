"""End-to-end jobs. Each job is a function of DataFrames; the ``*_at`` functions
run it on the tables stored under a data folder."""
