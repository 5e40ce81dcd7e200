"""Readers and writers: input files, collection tables, result tables and scratch space."""
