"""Structured Streaming jobs (``jobs``), delivery replays (``replay``) and their
replay-safe sinks (``sinks``)."""
