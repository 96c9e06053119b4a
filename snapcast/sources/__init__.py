"""Landed snapshot files, raw tables, and the capture job that produces the files."""
