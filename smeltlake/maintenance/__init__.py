"""Maintenance jobs that change a table's file layout without changing its rows."""
