"""Readers and writers: lake tables, CSV, JDBC and folders of saved pages."""
