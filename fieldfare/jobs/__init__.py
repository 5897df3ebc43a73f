"""End-to-end batch jobs that read the feeds and write tables."""
