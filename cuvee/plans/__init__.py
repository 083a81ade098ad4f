"""End-to-end jobs: each reads a folder of stored tables and returns its result table."""
