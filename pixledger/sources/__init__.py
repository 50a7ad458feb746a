"""Readers for landing data and catalogue state."""
