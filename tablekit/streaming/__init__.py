"""Structured Streaming: sources, event-time windows and restartable sinks.

The window and filter operators take a DataFrame and work the same on batch and
streaming input, so a stream's final result can be checked against the batch
aggregate over the same rows.
"""
