"""Readers for the input tables, CSV archives, node tree backups and the remote service."""
