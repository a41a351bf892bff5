"""Structured Streaming jobs: ingestion of arriving reading files, the reject
stream, hourly maxima, metric windows, alarms and upload triggers.

Every job keeps its progress in a checkpoint under the session's shared
checkpoint folder, so a stopped job resumes where it left off and a file is
never processed twice.  Aggregating jobs must not drop late input, so instead
of watermarked state they store one partial aggregate per micro-batch,
written idempotently under the batch id, and the current result is the merge
of the partials.  State then lives in ordinary Parquet files and late input
simply adds a partial.
"""
