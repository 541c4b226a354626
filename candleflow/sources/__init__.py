"""Readers and writers for remote archives, landing and staging folders, and stored tables."""
