"""Refresh jobs for the procurement modules, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per table (``<name>.parquet``). Jobs that
write results put them in new folders below the session's output root (see
:mod:`viewdelta.session`) and return the DataFrame read back from there.
"""
