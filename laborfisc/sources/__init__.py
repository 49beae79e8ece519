"""Raw source readers, and file and table storage for job outputs."""
