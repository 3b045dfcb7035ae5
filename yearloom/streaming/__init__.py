"""Structured Streaming jobs for loading and monitoring data.

Each job takes a streaming DataFrame and starts queries that process all available data and then
stop. Rerunning a job with the same checkpoint resumes without losing or duplicating rows. Pass a
:class:`~yearloom.streaming.runner.StreamRunner` with an interval to keep the queries running.
"""
