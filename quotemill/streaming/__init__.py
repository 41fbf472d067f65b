"""Structured Streaming jobs that update warehouse tables as data arrives.

Vendors correct bars weeks later, so jobs accept arbitrarily late data and set no watermark. Each job applies
a micro-batch to its tables with an idempotent, order-independent merge. Combined with checkpointing, this
ensures that a restart neither loses nor duplicates data.

Every ``start_*`` function returns the running query. Without an ``interval``, the query processes all available
data and stops; with one, such as ``"1 minute"``, it keeps running on that trigger interval.
"""
