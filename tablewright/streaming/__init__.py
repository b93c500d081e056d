"""The incident jobs as Structured Streaming queries over a folder of arriving files."""
