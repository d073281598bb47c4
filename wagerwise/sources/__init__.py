"""Readers and writers: landed tables, odds-service payloads, CSV hand-offs."""
