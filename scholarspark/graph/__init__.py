"""Graph algorithms on vertex and edge DataFrames, independent of the paper schema."""
