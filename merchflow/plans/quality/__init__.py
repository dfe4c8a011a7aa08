"""Reports on data quality issues in the extracts and their impact on the results."""
