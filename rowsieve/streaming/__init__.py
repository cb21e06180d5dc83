"""Structured Streaming jobs for loading records, computing data quality metrics and merging changes.

The jobs use no watermarks, because late records must not be dropped and ids must never expire from state. All state
is held in aggregations, so hot keys are partially aggregated in each task before reaching the state store.
"""
