"""Structured Streaming ingestion of monthly trip files."""

from tripline.streaming.trip_stream import TripStream, stream_trip_files

__all__ = ["TripStream", "stream_trip_files"]
