"""Readers of landed data and fetchers of remote services."""
