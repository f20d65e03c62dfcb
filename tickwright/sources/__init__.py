"""Readers for tables, raw tick files, JSON messages and relational databases."""
