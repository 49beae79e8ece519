"""End-to-end pipelines, from source tables to exported and published results."""
