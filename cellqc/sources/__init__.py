"""Readers and writers: the sample sheet, input tables, rule files, file discovery and reports."""
