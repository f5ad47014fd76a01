"""Column expressions: message parsing, JSON encoding and UTC time helpers.

Every function here returns a ``Column`` built from Spark built-ins, so it
runs inside whole-stage code generation and works on batch and streaming
DataFrames alike.
"""
