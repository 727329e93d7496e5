"""Readers and writers for the raw tables and the stored event layouts."""
