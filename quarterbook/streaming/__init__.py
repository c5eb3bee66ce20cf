"""Update tables incrementally with Structured Streaming as new data arrives.

Statements are restated months later, so no stream uses a watermark and late rows are never dropped.
"""
