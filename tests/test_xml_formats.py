"""Tests for XML update requests and search responses. The hand-written payloads are synthetic test data."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import inline
from facetframe.queries.tables import messages
from facetframe.sources.responses import parse_response_headers, parse_response_pages
from tests.compare import assert_rows_equal, read_records
from tests.markup import (
    as_int,
    find_elements,
    first,
    parse_xml_root,
    get_update_status,
    texts,
)


def read_update_requests(data_dir):
    return sorted(
        {
            (row["seq"], row["params"], row["payload"])
            for row in read_records(data_dir, "update_requests")
        }
    )


def apply_updates_sequentially(data_dir):
    columns = ("id", "doc_version", "device", "severity", "title")
    docs, skipped = [
        tuple(doc[name] for name in columns)
        for doc in read_records(data_dir, "messages")
    ], []
    for seq, _, payload in read_update_requests(data_dir):
        update = parse_xml_root(payload, "update")
        query_pattern = r"device:([A-Za-z0-9-]+)|\(device:([A-Za-z0-9-]+) AND severity:\[([0-9]+) TO ([0-9]+)\]\)"
        query_matches = (
            [
                re.fullmatch(query_pattern, query)
                for query in texts(update, "delete", "query")
            ]
            if update
            else []
        )
        if get_update_status(update) != "ok" or not all(query_matches):
            skipped.append((seq,))
            continue
        for doc in find_elements(update, "add", "doc"):
            key, device, title = (
                first(doc, f"field:{name}") for name in ("id", "device", "title")
            )
            if doc.parentNode.getAttribute("overwrite") != "false":
                docs = [existing_doc for existing_doc in docs if existing_doc[0] != key]
            docs.append(
                (key, seq, device, first(doc, "field:severity", read=as_int), title)
            )
        delete_ids = texts(update, "delete", "id")
        docs = [doc for doc in docs if doc[0] not in delete_ids]
        for match in query_matches:
            if match[1]:
                docs = [doc for doc in docs if doc[2] != match[1]]
            else:
                min_severity, max_severity = int(match[3]), int(match[4])
                docs = [
                    doc
                    for doc in docs
                    if doc[2] != match[2]
                    or doc[3] is None
                    or not min_severity <= doc[3] <= max_severity
                ]
    return docs, skipped


def make_response_df(spark, content):
    return spark.createDataFrame(
        [(f"<response>{content}</response>",)], "payload string"
    )


def test_response_fields_use_first_occurrence_without_type_coercion(spark):
    content = """
        <result>
          <doc><long name="n">1</long><int name="n">2</int><str name="s"/><int name="_version_">3</int>
               <arr name="a"><int>1</int><str> &amp; </str><null/><str/></arr><bool name="b">yes</bool></doc>
          <doc><int name="n">2147483647</int><str name="a">x</str><long name="_version_">1e3</long>
               <bool name="b">true</bool><date name="d">2024-07-01T08:30:00Z</date>
               <doc><str name="s">inner</str></doc></doc>
        </result>
        <result><doc/></result>
    """
    pages = parse_response_pages(
        make_response_df(spark, content),
        {"n": "int", "s": "str", "a": "arr", "b": "bool", "d": "date"},
    )
    assert_rows_equal(
        pages.select(inline("docs")),
        [
            (-1, None, "", [" & ", ""], None, None),
            (-1, 2**31 - 1, None, None, True, datetime(2024, 7, 1, 8, 30)),
        ],
    )


def test_misplaced_and_malformed_header_values_are_treated_as_missing(spark):
    content = """
        <lst name="responseHeader"><int name="status">bad</int><str name="QTime">4</str>
          <lst name="params"><int name="status">500</int><arr name="fq"><str>a</str><str>b</str></arr></lst>
          <str name="nextCursorMark">inner</str></lst>
        <result numFound="many" start="7" maxScore="1.5f"/>
    """
    expected_params = [("status", "500"), ("fq", "a"), ("fq", "b")]
    assert_rows_equal(
        parse_response_headers(make_response_df(spark, content)),
        [("ok", -1, -1, -1, 7, None, None, None, expected_params)],
    )
