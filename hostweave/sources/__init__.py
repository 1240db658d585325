"""Readers and writers for sensor files, flow tables, graphs and reports."""
