"""Inputs: stored tables, landed text, message topics, generated rows."""
