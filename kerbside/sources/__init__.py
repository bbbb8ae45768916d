"""Readers and writers: landed tables, JSON envelopes, semicolon CSV exports, delivery manifests."""
