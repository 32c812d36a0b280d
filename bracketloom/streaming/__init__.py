"""Streaming jobs that incrementally update tables as source files arrive.

Each job processes all data that has arrived since its last run with the same ``output_dir``, stops,
and returns the updated table. Results can be resent or corrected years later, so there
is no watermark and late rows are never dropped.
"""
