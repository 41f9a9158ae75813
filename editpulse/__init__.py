"""editpulse: burst detection over wiki edit logs, as Spark batch and Structured Streaming jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (readers), ``operators`` (DataFrame
operators), ``sinks`` (writers), ``plans`` (query functions) and ``streaming`` (stream jobs).
"""
