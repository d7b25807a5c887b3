"""Schedulable batch jobs, each of which reads from storage and persists its output."""
