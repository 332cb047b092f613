"""Batch jobs.

A job takes a session and ``data_dir``, the folder that holds the input tables, and returns its
result. A job that stores tables also takes an ``output_dir``; without one it writes to a new
folder in the session's shared working space.
"""
