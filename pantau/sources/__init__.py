"""Readers and writers: the given tables, the raw lake, the topic, the warehouse, the search feed."""
