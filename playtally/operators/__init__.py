"""Analyses implemented as storage-independent DataFrame transformations."""
