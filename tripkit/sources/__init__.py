"""Readers and writers: CSV deliveries, Parquet layers, JSON corpora, text lexicons."""
