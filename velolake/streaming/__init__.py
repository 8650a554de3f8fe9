"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and an output warehouse, and returns the running
query. With `every_s` it runs continuously; otherwise it processes the available data and stops. Checkpoints
are stored in the output warehouse, so a restarted job resumes without losing or duplicating rows.

Each `stream_*` function replays a stored table through one of these jobs and returns the final result.
Calling it again with the same output resumes from the checkpoint.
"""
