"""Readers and writers: feed tables, landing drops, layer tables."""
