"""Readers and writers: project tables, CSV, JDBC and the warehouse's stored layers."""
