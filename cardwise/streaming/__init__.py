"""Continuous jobs on Structured Streaming.

Every micro-batch writes its results into its own ``_epoch`` partition with
dynamic partition overwrite. A batch replayed after a failure or restart
recomputes the same rows from the same input and earlier epochs, and replaces
exactly what its first attempt wrote, so outputs are exactly-once even though
the file sink underneath is not transactional across tables.
"""
