"""Report plans over fleet telemetry, each a function of DataFrames returning a DataFrame."""
