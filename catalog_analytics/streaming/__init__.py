"""Structured Streaming jobs over arriving listings and catalog CSV lines.

Every job keeps its progress in a checkpoint folder and writes through a sink
whose result does not change when a micro-batch is replayed after a restart:
file sinks are exactly-once, and ``foreachBatch`` outputs are tagged with the
batch id and read back idempotently.
"""
