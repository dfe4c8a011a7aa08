"""Jobs that process archived extracts. All months are computed together."""
