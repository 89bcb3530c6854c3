"""ludex: game-market analytics on Apache Spark.

Turns landed storefront, review, ownership, tag, metadata and player-count
responses into clean tables, keeps those tables current through batch merges
and a snapshot stream, ranks games by an opportunity score and reports on
tags, price bands, niches and yearly trends.

Layout:
  functions/  column expressions (parsing, formatting, numeric guards)
  operators/  DataFrame -> DataFrame transformations
  sources/    table, payload and CSV readers and writers
  plans/      end-to-end jobs over a data directory, one per named query
  streaming/  Structured Streaming jobs over landed responses
"""

__all__ = ["config", "schemas", "session"]
