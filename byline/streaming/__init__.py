"""Long-running Structured Streaming jobs that consume the staging folder."""
