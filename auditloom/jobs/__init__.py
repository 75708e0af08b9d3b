"""Batch jobs that write to a warehouse. Each commits once per unit of work and is safe to rerun."""
