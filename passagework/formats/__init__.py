"""Parsers that extract labelled text from the content of a single document."""
