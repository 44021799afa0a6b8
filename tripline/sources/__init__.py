"""Readers for monthly trip files and relational databases."""
