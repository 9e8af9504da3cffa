"""Structured Streaming jobs that process the service's tables incrementally.

Each job is a small class bound to a directory. ``start`` takes a streaming DataFrame and returns the
running queries; ``read`` returns the current result at any time, from any session. The directory holds the
checkpoints as well as the tables, so restarting a job on the same directory resumes it with
exactly-once semantics.

Late data is processed however late it arrives. The only watermark, in ``live_logs``, is used to detect inactive logs.
"""
