"""Structured Streaming jobs.

Revisions and redeliveries can arrive arbitrarily late, so rows must not be dropped by a
watermark, and unbounded state does not belong in executor memory. Each job therefore stores its
state in a keyed warehouse table and accesses only the partitions that a micro-batch affects. All
writes are keyed, so replaying a batch is idempotent.
"""
