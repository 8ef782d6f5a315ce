"""Readers and writers: stored tables, document exports, literal lines, reports."""
