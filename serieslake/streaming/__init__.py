"""Structured Streaming jobs over arriving quotes and landing files.

Every sink is idempotent: a micro-batch that is replayed after a failure
merges or anti-joins against what is already written, so progress kept in
the checkpoint folder plus the lake tables survive any restart without loss
or double counting.
"""
