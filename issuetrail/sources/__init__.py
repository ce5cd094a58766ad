"""Readers and writers for tracker tables, databases, text files and the warehouse."""
