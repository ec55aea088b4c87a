"""The reports and ledger jobs, each a function from input DataFrames to a result."""
