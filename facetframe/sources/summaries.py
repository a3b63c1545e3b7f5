"""Parse facet counts, pivots, statistics and groups from saved search server XML responses::

    <response>
      <lst name="facet_counts"><lst name="facet_fields">...</lst><lst name="facet_pivot">...</lst></lst>
      <lst name="stats"><lst name="stats_fields">...</lst></lst>
      <lst name="grouped">...</lst>
    </response>

All sections are optional and unknown elements are ignored. Where a single element is expected, the first match is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from facetframe.functions.markup import read_xml
from facetframe.functions.values import parse_integer, parse_real

FACET = "facet"
PIVOT = "pivot"
STATS = "stats"
GROUPING = "grouping"
GROUP = "group"

# Maps each statistics column to its name in the XML response.
STAT_NAMES_BY_COLUMN = {
    "doc_count": "count",
    "missing": "missing",
    "min_value": "min",
    "max_value": "max",
    "total": "sum",
    "sum_of_squares": "sumOfSquares",
    "mean": "mean",
    "stddev": "stddev",
}

_VALUE_TAGS = ("str", "int", "long", "double", "bool", "date", "null")
_ENTRIES_SCHEMA = f"""
    entries array<struct<
        section: string, pos: bigint, field_name: string, path: array<string>,
        {", ".join(f"{name}: string" for name in STAT_NAMES_BY_COLUMN)}, num_groups: string, ids: array<string>
    >>
"""


def parse_summaries(responses: DataFrame) -> DataFrame:
    """Add an ``entries`` column with each response's summary values as strings, or null if ``payload`` is malformed."""
    return responses.withColumn(
        "entries",
        read_xml(col("payload"), "response", _entries, _ENTRIES_SCHEMA)["entries"],
    )


def explode_summary_entries(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``entries`` into one typed row per entry, keeping ``passthrough_cols``.

    ``pos`` is the entry's position within its response and ``section``. ``path`` identifies a facet value, pivot
    bucket, statistics breakdown or group. Missing fields and unparseable or non-finite numbers are null.
    """

    def parse_finite(name: str) -> Column:
        number = parse_real(col(name))
        return when(F.abs(number) < float("inf"), number)

    integer_cols = {
        name: parse_integer(col(name))
        for name in ("doc_count", "missing", "num_groups")
    }
    float_cols = {
        name: parse_finite(name)
        for name in ("total", "sum_of_squares", "mean", "stddev")
    }
    return responses.select(*passthrough_cols, inline("entries")).withColumns(
        integer_cols | float_cols
    )


def _entries(response: Element) -> dict:
    counts = _named(response, "lst", "facet_counts")
    groupings = _named(response, "lst", "grouped").findall("lst")
    sections = {
        FACET: _parse_facets(_named(counts, "lst", "facet_fields")),
        PIVOT: _buckets(_named(counts, "lst", "facet_pivot")),
        STATS: _blocks(_named(_named(response, "lst", "stats"), "lst", "stats_fields")),
        GROUPING: map(_parse_grouping, groupings),
        GROUP: (group for grouping in groupings for group in _groups(grouping)),
    }
    return {
        "entries": [
            {"section": section, "pos": pos, **entry}
            for section, entries in sections.items()
            for pos, entry in enumerate(entries, start=1)
        ]
    }


def _parse_facets(facet_fields: Element) -> Iterator[dict]:
    for field in _deduplicate_by_name(facet_fields.findall("lst")):
        for count in _deduplicate_by_name(
            child for child in field if child.tag in ("int", "long")
        ):
            yield {
                "field_name": field.get("name"),
                "path": [count.get("name")],
                "doc_count": "".join(count.itertext()),
            }


def _buckets(pivots: Element) -> Iterator[dict]:
    for pivot in pivots.findall("arr"):
        stack = [([], bucket) for bucket in reversed(pivot.findall("lst"))]
        while stack:
            parent_path, bucket = stack.pop()
            path = [*parent_path, _value(bucket, "value")]
            yield {
                "field_name": pivot.get("name"),
                "path": path,
                "doc_count": _value(bucket, "count"),
            }
            stack += [
                (path, child)
                for child in reversed(_named(bucket, "arr", "pivot").findall("lst"))
            ]


def _blocks(stats_fields: Element) -> Iterator[dict]:
    for field in stats_fields.findall("lst"):
        facets = _named(field, "lst", "facets").findall("lst")
        breakdowns = [
            ([facet.get("name"), block.get("name")], block)
            for facet in facets
            for block in facet.findall("lst")
        ]
        for path, block in [([], field), *breakdowns]:
            stats = {
                column: _value(block, name)
                for column, name in STAT_NAMES_BY_COLUMN.items()
            }
            yield {"field_name": field.get("name"), "path": path, **stats}


def _parse_grouping(grouping: Element) -> dict:
    totals = {
        "doc_count": _value(grouping, "matches"),
        "num_groups": _value(grouping, "ngroups"),
    }
    return {
        "field_name": grouping.get("name"),
        "path": [],
        **_parse_doclist(grouping),
        **totals,
    }


def _groups(grouping: Element) -> Iterator[dict]:
    for group in _named(grouping, "arr", "groups").findall("lst"):
        yield {
            "field_name": grouping.get("name"),
            "path": [_value(group, "groupValue")],
            **_parse_doclist(group),
        }


def _parse_doclist(parent: Element) -> dict:
    docs = parent.find("result[@name='doclist']")
    if docs is None:
        return {}
    return {
        "doc_count": docs.get("numFound"),
        "ids": [_value(doc, "id", ("str",)) for doc in docs.findall("doc")],
    }


def _named(parent: Element, tag: str, name: str) -> Element:
    element = parent.find(f"{tag}[@name='{name}']")
    return Element(tag) if element is None else element


def _value(
    parent: Element, name: str, tags: tuple[str, ...] = _VALUE_TAGS
) -> str | None:
    element = next(
        (child for child in parent if child.tag in tags and child.get("name") == name),
        None,
    )
    return (
        None
        if element is None or element.tag == "null"
        else "".join(element.itertext())
    )


def _deduplicate_by_name(elements: Iterable[Element]) -> list[Element]:
    elements = list(elements)
    last_by_name = {element.get("name"): element for element in elements}
    return [
        element for element in elements if last_by_name[element.get("name")] is element
    ]
