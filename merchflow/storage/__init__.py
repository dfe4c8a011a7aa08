"""Storage for job outputs: scratch space, workspaces, delimited files and incrementally updated tables."""
