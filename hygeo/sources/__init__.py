"""Readers for stored tables, portal pages and XML feeds."""
