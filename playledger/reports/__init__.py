"""Reports on listening activity.

A report's ``plays`` argument accepts the stored fact table or the output of ``operators.star.counted_plays``.
"""
