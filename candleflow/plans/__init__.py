"""Restartable batch jobs that chain sources and operators: acquire, transform and merge."""
