"""Structured Streaming jobs that process input incrementally and resume from checkpoints.

Records may arrive weeks late and must not be dropped, so no job here uses a watermark. Each either
compares a micro-batch against its stored table or keeps small keyed state on disk.
"""
