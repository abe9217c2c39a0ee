"""Readers and writers: stored tables, landed text lines, class lists, run logs."""
