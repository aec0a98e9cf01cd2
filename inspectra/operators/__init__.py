"""Table operators. Each takes and returns DataFrames; none collects data."""
