"""The reports and jobs, each a function of DataFrames (or paths) to a DataFrame."""
