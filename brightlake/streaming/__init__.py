"""Structured Streaming forms of the silver and gold clickstream jobs."""
