"""Parse saved XML responses from a search server. A value's tag gives its type, and types are never coerced::

    <response>
      <lst name="responseHeader"><int name="status">0</int><int name="QTime">3</int></lst>
      <result numFound="1" start="0"><doc><str name="id">a</str><long name="_version_">7</long></doc></result>
      <str name="nextCursorMark">...</str>
    </response>

Elements are looked up by their ``name`` attribute. If a name is repeated, the first match is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, transform, when

from facetframe.collection import NO_VERSION
from facetframe.errors import InvalidRequest
from facetframe.functions.markup import read_xml
from facetframe.functions.values import parse_integer, parse_real, parse_time

UNKNOWN_VALUE = -1
"""Sentinel for a count, status or time that is missing from a response."""

_VERSION_FIELD = "_version_"
_PARSERS_BY_TAG = {
    "str": lambda text: text,
    "arr": lambda texts: texts,
    "int": partial(parse_integer, data_type="int"),
    "long": parse_integer,
    "float": parse_real,
    "double": parse_real,
    "bool": lambda text: when(text.isin("true", "false"), text == "true"),
    "date": parse_time,
}
_HEADER_SCHEMA = """
    status string, int_time string, long_time string, found string, start string, score string,
    cursor string, error string, params array<struct<param_name: string, param_value: string>>
"""


def parse_response_headers(df: DataFrame) -> DataFrame:
    """Replace the ``payload`` column with the metadata parsed from each response.

    ``outcome`` is ``ok``, ``failed`` (non-zero status) or ``unreadable`` (all other metadata is null). The other
    columns are ``status, query_ms, num_found, page_start, max_score, next_cursor, error_message`` and
    ``params``, the request parameters echoed in the response.
    """
    header = col("_reply")
    status = parse_integer(header["status"], "int")

    def coalesce_or_unknown(*cols: Column) -> Column:
        return when(header.isNotNull(), coalesce(*cols, lit(UNKNOWN_VALUE)))

    columns = {
        "outcome": when(header.isNull(), "unreadable")
        .when(status != 0, "failed")
        .otherwise("ok"),
        "status": coalesce_or_unknown(status),
        "query_ms": coalesce_or_unknown(
            parse_integer(header["int_time"], "int"), parse_integer(header["long_time"])
        ),
        "num_found": coalesce_or_unknown(parse_integer(header["found"])),
        "page_start": coalesce_or_unknown(parse_integer(header["start"])),
        "max_score": parse_real(header["score"]),
        "next_cursor": header["cursor"],
        "error_message": header["error"],
        "params": header["params"],
    }
    parsed_df = df.withColumn(
        "_reply",
        read_xml(col("payload"), "response", _extract_header_fields, _HEADER_SCHEMA),
    )
    return parsed_df.withColumns(columns).drop("payload", "_reply")


def parse_response_pages(df: DataFrame, field_tags: Mapping[str, str]) -> DataFrame:
    """Add ``docs``, the documents in each response's first result, or null if ``payload`` cannot be parsed.

    ``field_tags`` maps each field to extract to its expected tag: ``str``, ``int``, ``long``, ``float``, ``double``,
    ``bool``, ``date``, or ``arr`` for a list of strings. A field with a different tag is null. Each document also
    gets a ``doc_version``, which defaults to -1.
    """
    if unknown_tags := set(field_tags.values()) - set(_PARSERS_BY_TAG):
        raise InvalidRequest(f"unknown value tags {sorted(unknown_tags)}")
    fields = {**field_tags, _VERSION_FIELD: "long"}
    fields_ddl = ", ".join(
        f"`{name}`: {'array<string>' if tag == 'arr' else 'string'}"
        for name, tag in fields.items()
    )

    def extract_raw_docs(response: Element) -> dict:
        result = response.find("result")
        docs = [] if result is None else map(_named, result.findall("doc"))
        return {
            "docs": [
                {name: _content(doc.get(name), tag) for name, tag in fields.items()}
                for doc in docs
            ]
        }

    def parse_doc(doc: Column) -> Column:
        version = coalesce(parse_integer(doc[_VERSION_FIELD]), lit(NO_VERSION)).alias(
            "doc_version"
        )
        return struct(
            version,
            *(
                _PARSERS_BY_TAG[tag](doc[name]).alias(name)
                for name, tag in field_tags.items()
            ),
        )

    page = read_xml(
        col("payload"),
        "response",
        extract_raw_docs,
        f"docs array<struct<{fields_ddl}>>",
    )
    return df.withColumn("docs", transform(page["docs"], parse_doc))


def _named(parent: Element) -> dict[str | None, Element]:
    return {child.get("name"): child for child in reversed(parent)}


def _content(element: Element | None, tag: str) -> str | list[str] | None:
    if element is None or element.tag != tag:
        return None
    if tag == "arr":
        return [_content(child, "str") for child in element.findall("str")]
    return "".join(element.itertext())


def _extract_header_fields(response: Element) -> dict:
    def find_child(parent: Element, tag: str, name: str) -> Element:
        child = parent.find(f"{tag}[@name='{name}']")
        return Element("absent") if child is None else child

    def find_text(parent: Element, tag: str, name: str) -> str | None:
        return _content(find_child(parent, tag, name), tag)

    header = find_child(response, "lst", "responseHeader")
    result = response.find("result")
    result_attrs = {} if result is None else result.attrib
    return {
        "status": find_text(header, "int", "status"),
        "int_time": find_text(header, "int", "QTime"),
        "long_time": find_text(header, "long", "QTime"),
        "found": result_attrs.get("numFound"),
        "start": result_attrs.get("start"),
        "score": result_attrs.get("maxScore"),
        "cursor": find_text(response, "str", "nextCursorMark"),
        "error": find_text(find_child(response, "lst", "error"), "str", "msg"),
        "params": [
            (param.get("name"), "".join(value.itertext()))
            for param in find_child(header, "lst", "params")
            for value in (param if param.tag == "arr" else [param])
        ],
    }
