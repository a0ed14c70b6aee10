"""Readers and writers for files, object stores, topics, databases and the library's table store."""
