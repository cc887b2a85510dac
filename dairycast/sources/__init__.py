"""Readers and writers: raw sale lines, master tables, result tables."""
