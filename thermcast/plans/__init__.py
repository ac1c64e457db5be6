"""End-to-end batch jobs. Each reads and writes a ``Warehouse`` and is safe to rerun."""
