"""Structured Streaming loads."""

from aerolake.streaming.checkin_files import checkin_file_stream, run_checkin_stream

__all__ = ["checkin_file_stream", "run_checkin_stream"]
