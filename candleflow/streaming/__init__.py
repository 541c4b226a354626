"""Structured Streaming jobs. All handle out-of-order input and resume from a checkpoint."""
