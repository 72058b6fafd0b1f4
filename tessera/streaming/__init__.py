"""Structured Streaming jobs that keep keyed tables current.

Every job reads its source as a file stream and merges each micro-batch into
an output table inside ``foreachBatch``.  The output table is the state: it
is partitioned by a hash bucket of the key, and a micro-batch rewrites only
the buckets it touches (dynamic partition overwrite) with the merge of their
old rows and the new ones.  The merge is idempotent, so a batch replayed
after a failure produces the same table, and the stream's checkpoint makes a
restart resume where it stopped.
"""
