"""Rules for cleaning raw extracts and merging them into products, used by all other jobs."""
