"""Spark jobs that turn hotel-distribution message logs and booking files into tables."""
