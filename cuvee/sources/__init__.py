"""Scans of stored tables and payloads, and the sinks the jobs write to."""
