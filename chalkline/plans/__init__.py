"""Jobs and reports.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir``
contains the input tables. Jobs that write output also take ``out_dir``; if it is
omitted, they do a dry run that writes to a scratch directory.
"""
