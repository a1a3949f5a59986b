"""Readers and writers for export files, staged tables and the labelled post table."""
