"""Structured Streaming jobs that incrementally update tables as files arrive.

Load readings are revised weeks later and station files arrive out of order, so no job sets a watermark or drops late
data. Every job produces the same table as its batch counterpart, regardless of micro-batch boundaries.
"""
