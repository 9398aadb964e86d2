"""Reusable DataFrame operators: parse, validate, deduplicate, sessionize, upsert, graphs."""
