"""DataFrame operators.  Each takes DataFrames and column names and returns a
DataFrame, so the operators compose into larger jobs and Catalyst optimises the
whole chain at once."""
