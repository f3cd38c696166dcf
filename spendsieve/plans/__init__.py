"""Batch jobs that orchestrate sources and operators: load, merge, process requests, export."""
