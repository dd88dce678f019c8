"""Read-only analyses that build reports from DataFrames."""
