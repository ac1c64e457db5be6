"""Operators that turn a web crawl into training text for language models.

All operators follow these conventions:

- Each input row is a separate document, page or vector. Identical rows are treated like any
  other duplicates, and null IDs are passed through.
- Null text is treated as an empty string.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor
  requires recomputing only its running tasks.
"""
