"""The jobs and reports.  Each is a function of DataFrames; runners take table locations."""
