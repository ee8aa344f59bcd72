"""Streaming jobs that incrementally update stored tables as events arrive.

Events can arrive days late or be timestamped years in the past, and none may be dropped, so no job
uses a watermark. State that grows over time is kept in date-partitioned tables rather than in Spark's
state store, and each micro-batch reads only the dates it affects.
"""
