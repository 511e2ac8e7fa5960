"""I/O for input tables, landed pages, lake folders and scratch storage."""
