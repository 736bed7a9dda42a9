"""Readers and writers: typed tables, the message topic, the raw and curated zones."""
