"""Readers and writers: CSV feeds, versioned tables, landing directories and relational databases."""
