"""Readers for stored tables and text files, the delimited sink, and scratch folders."""
