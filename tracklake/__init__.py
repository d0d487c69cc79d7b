"""tracklake: playlist ingestion on Spark.

Paged, nested JSON feeds of music playlists become clean relational tables:
pages are resolved and assembled into fetch runs, landed as raw JSON
documents, normalized into de-duplicated artists, albums and songs, checked
against key, not-null and reference rules, and loaded into serving tables.

Every operator is a function from DataFrames (or Columns) to DataFrames that
uses the caller's session; only sinks and checks run actions.
"""

__all__ = ["model"]
