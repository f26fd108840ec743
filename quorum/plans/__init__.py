"""Whole-table jobs that read, derive and write the silver and gold layers."""
