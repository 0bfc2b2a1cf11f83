"""Stored graph tables and the jobs that compose operators over a source directory."""
