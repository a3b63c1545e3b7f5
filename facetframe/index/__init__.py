"""A persisted inverted index that serves term, phrase, wildcard and relevance queries without scanning the text.

The index is a set of plain Parquet tables that Spark jobs write and join:

- :mod:`~facetframe.index.postings` builds the tables from a collection, using :mod:`~facetframe.index.inversion`.
- :mod:`~facetframe.index.maintenance` persists them for a commit and keeps them up to date.
- :mod:`~facetframe.index.reader` fetches the postings and statistics for a query's terms.
- :mod:`~facetframe.index.matching` substitutes postings for text fields, so every query runs unchanged.
- :mod:`~facetframe.index.max_score` prunes documents that cannot score high enough for the requested page.
- :mod:`~facetframe.index.searching` combines these modules to execute a search request.
"""
