"""Readers: input tables, landed CSV lines, fetched JSON payloads."""
