"""Structured Streaming jobs that incrementally update result tables as files arrive.

Late data is never dropped, so there are no watermarks, and results don't depend on arrival order or
batch boundaries. Aggregations whose state is no larger than their output use Spark's state store.
State that grows with the row count is stored in month-partitioned tables instead, and each
micro-batch rewrites only the affected partitions.
"""
