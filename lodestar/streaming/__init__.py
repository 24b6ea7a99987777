"""Structured Streaming versions of the landing jobs.

Every job reads a landing folder as a file stream, processes each micro-batch
with the same DataFrame operators as the batch jobs, and keeps its progress in
a checkpoint folder inside its output root, so a stopped job restarts where it
left off.  Sinks are exactly-once: appends use the file sink, and keyed tables
are kept as one folder of partial aggregates per micro-batch (overwritten if a
batch is replayed) that readers merge with the same associative aggregate.
"""
