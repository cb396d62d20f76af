"""Readers for the landed tables, the message topics and the visit-log store."""
