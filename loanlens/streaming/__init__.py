"""Continuous loading and running reports over arriving export files."""
