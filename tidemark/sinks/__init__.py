"""Outputs: hourly and labelled files, JDBC tables, Kafka topics.

Streaming writers require a checkpoint location: progress and output are
committed together, so a restarted query neither loses nor repeats output.
"""
