"""Readers for landing folders, the message stream and the feed archive."""
