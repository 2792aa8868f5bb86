"""Readers and writers: landed tables, CSV uploads, the message topic."""
