"""Batch jobs and reports: each reads tables, applies operators, publishes what it must and returns a DataFrame.

All take the session, the folder of input tables and, optionally, the folder of maintained tables; see ``Warehouse``.
"""
