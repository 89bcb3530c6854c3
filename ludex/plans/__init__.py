"""End-to-end jobs over a data directory of stored tables.

Each public job takes ``(spark, data_dir, **params)`` and returns a DataFrame.
Jobs that maintain tables write the next version below the session's shared
work folder (see ``ludex.session``) and return what they wrote.
"""
