"""Readers and writers for input tables, text folders, stored results and scratch space."""
