"""Readers for the tables, topics, files and declared views the jobs consume."""
