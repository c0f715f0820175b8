"""Runnable jobs and reports: each reads the named tables from a folder and returns a DataFrame."""
