"""Structured Streaming jobs that keep stored tables up to date as log files arrive.

A job is built from a streaming log (:func:`waymarts.sources.events.stream_log`) and a root folder
that holds its table, checkpoint and state. Its result does not depend on micro-batch boundaries,
and it resumes after a restart without losing or duplicating rows.
"""
