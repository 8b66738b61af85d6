"""Scans of the logs and lookups, and the sinks the feeds are written to."""
