"""Readers and writers: input tables, lake layers, the warehouse, HTTP and JDBC."""
