"""Ready-to-run jobs and reports.

Each takes a session and the folder of input tables, and returns a DataFrame. Those that store
something also take an ``output`` folder; without one they use a new folder on shared storage.
A module ending in ``_sql`` states the same results in DuckDB SQL, for the tests to compare with.
"""
