"""Streaming jobs. Each incrementally updates a stored table and returns it when the stream ends.

By default, a job processes the available data and stops; ``Pace(interval=...)`` keeps it running.
Restarting with the same ``output_dir`` resumes where it stopped, with exactly-once processing.
Late-arriving accounts and actions are always included, so there are no watermarks.
"""
