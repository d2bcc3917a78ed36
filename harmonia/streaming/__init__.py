"""Structured Streaming: continuous conversion of arriving source files."""
