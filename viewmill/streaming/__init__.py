"""Streaming jobs that update tables incrementally.

Input lateness is unbounded, so no job uses a watermark. Late rows are always processed, and the
final table is independent of micro-batch boundaries and job restarts.
"""
