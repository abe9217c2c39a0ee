"""Structured Streaming jobs over landed lines and logged run metrics.

Each job reads its table as a file stream, keeps its progress (and, where it
aggregates, its state) in a checkpoint folder, and writes every micro-batch's
result into a change table partitioned by batch id.  A batch that is replayed
after a failure overwrites its own partition, so a stop and restart neither
loses nor repeats anything; readers apply latest-wins over the change table.
"""
