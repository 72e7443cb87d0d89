"""Readers and writers: raw tables, receipt files, CSV reports and JDBC."""
