"""Readers and writers for files, catalog tables, databases and topics."""
