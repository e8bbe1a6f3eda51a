"""Readers and writers: the message log (files or broker), archive and published tables."""
