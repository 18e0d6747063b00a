"""Structured Streaming: feed landings, restarts, incremental hot cells, rescoring."""
