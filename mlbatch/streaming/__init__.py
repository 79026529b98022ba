"""Structured Streaming jobs over arriving posts and fuel records.

State lives in Spark's state store (checkpointed with the query), and each micro-batch writes its
output into a folder named by its batch id, so a batch replayed after a failure overwrites its own
output instead of duplicating it. Current tables are read back by reducing those batch folders.
"""
