"""Runnable jobs, grouped by subject.

A job takes a session and the folder of the input tables, and returns its result. One that writes
takes ``output_dir``; left out, it is a new folder inside the cluster's shared checkpoint folder.
``leagues`` limits a job to some leagues. The ``sql`` folder restates the exact jobs in DuckDB SQL.
"""
