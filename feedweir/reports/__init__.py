"""Audit reports for a sync: export contents, rule behaviour, and rows dropped or changed by a merge."""
