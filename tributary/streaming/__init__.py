"""Structured Streaming jobs over folders of landed record files.

Every job reads a topic folder as a stream (oldest file first), keeps its
state and progress in a checkpoint folder, and writes through
``foreachBatch`` into a materialised store (see
:mod:`tributary.sources.store`), overwriting one folder per batch id so a
retried batch replaces itself. A job can be stopped at any time and resumed
from its checkpoint; the final store does not depend on how the input was
split into micro-batches.
"""
