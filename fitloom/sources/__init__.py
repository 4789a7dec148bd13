"""Readers and writers for tables, delimited text, archives, array shards, images and email."""
