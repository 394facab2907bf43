"""Readers, scans, ingestion and sinks of monthly data."""
