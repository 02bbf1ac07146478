"""Data quality jobs that detect issues in incoming data and report how they would affect a load."""
