"""Readers and writers: stored tables, landed API responses, series CSV, request plans."""
