"""Structured Streaming versions of the jobs.

Every stream reads a table folder as a file stream with an explicit schema,
keeps a checkpoint, processes all available input and stops
(``trigger(availableNow=True)``). Writes are keyed by micro-batch id, so a batch
replayed after a failure overwrites its own output instead of adding to it.
"""
