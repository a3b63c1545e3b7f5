"""Immutable search requests and their facet and grouping options."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum
from typing import Any

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.plans.ordering import Sort
from facetframe.plans.predicates import EMPTY, Query, all_of, field

DEFAULT_PAGE_SIZE = 10


class _Unset(Enum):
    NOT_SET = "not set"


NOT_SET = _Unset.NOT_SET


@dataclass(frozen=True)
class FacetOptions:
    """Controls which facet values are returned. The prefix applies first, then the minimum count, then the limit.

    Attributes:
        limit: Keep this many values, ordered by count descending, then by value as a string. ``None`` keeps all.
        min_count: Drop values with fewer hits. With 0, values without any hits are included too.
        prefix: Keep only values that start with this prefix.
    """

    limit: int | None = 100
    min_count: int = 1
    prefix: str | None = None

    def __post_init__(self) -> None:
        if self.min_count < 0 or (self.limit or 0) < 0:
            raise InvalidRequest("a facet's limit and minimum count cannot be negative")


ALL_VALUES = FacetOptions(limit=None)


@dataclass(frozen=True)
class Grouping:
    """Controls how hits are grouped.

    Attributes:
        field: The single-valued field to group by.
        limit: The maximum number of documents per group.
        sort: The sort order within each group; defaults to the main sort.
        count: Whether a search also reports the number of groups.
        truncate: Whether a search's facets and statistics count only the first document of each group.
    """

    field: str
    limit: int = 1
    sort: Sequence[Sort] = ()
    count: bool = False
    truncate: bool = False

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise InvalidRequest("a group keeps at least one document")


@dataclass(frozen=True)
class SearchRequest:
    """The parameters of a search. Create modified copies with :meth:`change` and the ``with`` methods.

    Attributes:
        query: The main query, used for both matching and scoring.
        filters: Additional queries that every hit must match. They do not affect the score.
        shards: The shards to search; defaults to all shards.
        fields: The fields to return, which may include ``score``; defaults to all stored fields.
        sort: The sort order of the hits; defaults to sorting by score.
        rows: The page size. 0 returns only counts, facets and statistics, and ``None`` returns every hit. If it is
            not set, a page contains ten hits and an export contains all of them.
        start: The number of hits to skip. It cannot be combined with a cursor, even if it is 0.
        cursor: The position to resume from: ``BEGIN`` or the ``next_cursor`` of an earlier response.
        field_weights: Per-field score multipliers.
        facets: The fields whose values are counted.
        facet_options: Controls which facet values are returned. Pivots use its limit and minimum count.
        pivots: The field hierarchies for nested facet counts.
        stats: The fields to compute summary statistics for.
        stats_by: The fields by which the statistics are also grouped, one field at a time.
        grouping: How the hits are grouped.
        time_allowed: The time limit after which the search stops and returns partial results.
    """

    query: Query = EMPTY
    filters: Sequence[Query] = ()
    shards: Sequence[str] = ()
    fields: Sequence[str] = ()
    sort: Sequence[Sort] = ()
    rows: int | None | _Unset = NOT_SET
    start: int | None = None
    cursor: str | None = None
    field_weights: Mapping[str, float] | None = None
    facets: Sequence[str] = ()
    facet_options: FacetOptions = FacetOptions()
    pivots: Sequence[Sequence[str]] = ()
    stats: Sequence[str] = ()
    stats_by: Sequence[str] = ()
    grouping: Grouping | None = None
    time_allowed: timedelta | None = None

    def __post_init__(self) -> None:
        if self.offset < 0 or (self.page_size or 0) < 0:
            raise InvalidRequest(
                "the start offset and the page size cannot be negative"
            )
        if self.cursor is not None and self.start is not None:
            raise InvalidRequest("a start offset cannot be combined with a cursor")
        if self.cursor is not None and self.grouping and not self.collapses:
            raise InvalidRequest(
                "a cursor over groups needs one document per group, in the main sort"
            )

    @property
    def offset(self) -> int:
        return self.start or 0

    @property
    def page_size(self) -> int | None:
        return DEFAULT_PAGE_SIZE if self.rows is NOT_SET else self.rows

    @property
    def collapses(self) -> bool:
        """Whether the grouping keeps only the first document of each group in the main sort order."""
        grouping = self.grouping
        return (
            grouping is not None
            and grouping.limit == 1
            and tuple(grouping.sort) in ((), tuple(self.sort))
        )

    @property
    def lists_values_without_hits(self) -> bool:
        """Whether facets include zero-count values, which requires all searched documents rather than just the hits."""
        return bool(self.facets) and self.facet_options.min_count == 0

    def restrictions(self, collection: Collection) -> Query:
        """Combine the shard selection and the filters into one query."""
        return all_of(
            field(collection.shard_field).any_of(self.shards, literal=True),
            *self.filters,
        )

    def selection(self, collection: Collection) -> Query:
        """Return the full query that a hit must match: shards, filters and the main query."""
        return self.restrictions(collection) & self.query

    def change(self, **options: Any) -> SearchRequest:
        """Return a copy with the given attributes replaced."""
        return dataclasses.replace(self, **options)

    def with_items(self, **additions: Sequence[Any]) -> SearchRequest:
        """Return a copy with items appended to list attributes and deduplicated: ``with_items(facets=["tags"])``."""
        extended = {
            name: [*getattr(self, name), *new_items]
            for name, new_items in additions.items()
        }
        return self.change(
            **{name: _deduplicate(items) for name, items in extended.items()}
        )

    def without_items(self, **removals: Sequence[Any]) -> SearchRequest:
        """Return a copy with items removed from list attributes. Removing the last field selects all fields again."""
        remaining = {
            name: tuple(item for item in getattr(self, name) if item not in removed)
            for name, removed in removals.items()
        }
        return self.change(**remaining)

    def with_sort(self, term: Sort, *, keep_existing: bool = False) -> SearchRequest:
        """Return a copy that also sorts by ``term``.

        An existing sort on the same field is replaced at its current position, unless ``keep_existing`` is set.
        """
        terms = {existing.field: existing for existing in self.sort}
        if not (keep_existing and term.field in terms):
            terms[term.field] = term
        return self.change(sort=tuple(terms.values()))

    def without_sort(self, name: str) -> SearchRequest:
        """Return a copy that does not sort by the field ``name``."""
        return self.change(sort=tuple(term for term in self.sort if term.field != name))


def _deduplicate(items: list[Any]) -> tuple[Any, ...]:
    return tuple(item for index, item in enumerate(items) if item not in items[:index])
