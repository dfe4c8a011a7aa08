"""The monthly close pipeline: persisted stages, blocking checks and published deliverables."""
