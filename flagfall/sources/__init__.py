"""Readers and writers for trip files, CSV reports and the tables that jobs maintain."""
