"""Structured Streaming versions of the cleaning and heat jobs."""

from swelter.streaming.report_stream import ReportStream, run_quarantine_stream

__all__ = ["ReportStream", "run_quarantine_stream"]
