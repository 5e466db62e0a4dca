"""Readers and writers for files, stored tables and scratch space."""
