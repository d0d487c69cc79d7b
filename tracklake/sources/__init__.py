"""Readers and writers: ingestion tables, landed documents and the raw layer, page fetching
from a paged API, serving tables in the catalog and a JDBC sink."""
