"""Structured Streaming stages that run the batch jobs as files and messages arrive."""
