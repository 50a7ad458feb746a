"""Structured Streaming front ends: landing folders and ingestion requests, each served once."""
