"""Structured Streaming jobs: feed reports, the batch refresh and the lake loader."""
