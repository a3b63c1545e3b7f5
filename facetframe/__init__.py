"""Search, faceting and keyed updates for document tables on Apache Spark."""

from facetframe.collection import Collection
from facetframe.errors import (
    CollectionNotFound,
    InvalidQuery,
    InvalidRequest,
    StaleIndex,
    UnknownField,
    UpdateFailed,
)
from facetframe.operators.federation import Catalog
from facetframe.operators.search import SearchResponse, search
from facetframe.operators.updates import Update
from facetframe.plans.ordering import BEGIN, asc, cursor_after, desc
from facetframe.plans.predicates import (
    EMPTY,
    EVERYTHING,
    Query,
    all_of,
    any_of,
    default_field,
    field,
    negate,
    sql,
)
from facetframe.plans.request import FacetOptions, Grouping, SearchRequest
from facetframe.sources.store import StoredTable

__all__ = [
    "BEGIN",
    "EMPTY",
    "EVERYTHING",
    "Catalog",
    "Collection",
    "CollectionNotFound",
    "FacetOptions",
    "Grouping",
    "InvalidQuery",
    "InvalidRequest",
    "Query",
    "SearchRequest",
    "SearchResponse",
    "StaleIndex",
    "StoredTable",
    "UnknownField",
    "Update",
    "UpdateFailed",
    "all_of",
    "any_of",
    "asc",
    "cursor_after",
    "default_field",
    "desc",
    "field",
    "negate",
    "search",
    "sql",
]
