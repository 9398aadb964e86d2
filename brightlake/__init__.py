"""brightlake: a layered clickstream and commerce lakehouse on PySpark.

Bronze lands raw topic messages and provider files untouched, silver types,
validates, deduplicates and enriches them, and gold computes the shop's
traffic, sales and customer measures.  Every job is a DataFrame plan; rows
never pass through the Python driver.
"""

__all__ = ["session", "lake"]
