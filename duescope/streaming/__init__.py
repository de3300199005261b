"""Incremental versions of the reports over arriving export files."""
