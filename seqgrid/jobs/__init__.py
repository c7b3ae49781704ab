"""Spark jobs that process the stored logs.

A job is a function that takes a Spark session and the input table directory and returns a
DataFrame. Jobs that write tables also accept ``output_dir`` and return the written data. If
``output_dir`` is omitted, they write under the session's checkpoint directory.
"""
