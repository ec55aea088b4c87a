"""Structured Streaming jobs.

Every job runs micro-batches through foreachBatch, and every write it makes is
safe to repeat for the same batch: ledger legs and dead letters are appended
only when their content id is not stored yet, and derived state (balances,
hourly counts, the account master) is rewritten as a version named by the
batch id, computed from the previous committed version. A batch re-run after
a failure, or a whole stream replayed from a new checkpoint, therefore changes
nothing, and a stream stopped at any point resumes from its checkpoint.
"""
