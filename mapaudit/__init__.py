"""Structural audits of OpenStreetMap extracts on Apache Spark.

`sources` turns extract files into one entity DataFrame, `operators` holds
the analyses over it, `functions` the text formats, `plans` the end-to-end
jobs and exports, and `streaming` the incremental versions for data that
keeps arriving. Every analysis is a function from DataFrames to a lazy
DataFrame; the caller owns the session and the action.
"""
