"""DataFrame-to-DataFrame operators.  They take and return DataFrames, do no
I/O, and work the same on batch and streaming input where the operation
allows it."""
