"""Reports on the current month's revenue, prices and stock."""
