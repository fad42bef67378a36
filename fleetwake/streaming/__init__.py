"""Structured Streaming: query execution, fault-tolerant sinks and stateful operators."""
