"""Reports, benchmarks and audits built on the operators. Each takes and returns DataFrames."""
