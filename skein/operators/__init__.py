"""Distributed operators: running scans, windows, lateness, changelogs, alerts."""
