"""Streaming jobs that update tables as files arrive, reusing the batch transformations."""
