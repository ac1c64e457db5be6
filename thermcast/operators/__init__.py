"""Lazy ``DataFrame -> DataFrame`` transformations. None of them reads, writes or collects."""
