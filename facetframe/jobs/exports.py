"""Export search results of any size to a directory. An export is complete if and only if it has been committed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.operators.ranking import require_no_column_conflicts
from facetframe.operators.search import SearchResponse, search
from facetframe.plans.ordering import BEGIN, Order
from facetframe.plans.request import NOT_SET, SearchRequest
from facetframe.sources.store import Snapshot, StoredTable
from facetframe.sources.update_requests import doc_xml, pack_requests, request_bytes

logger = logging.getLogger(__name__)

OVERSIZE = "oversize"
"""Name of the sidecar table of an update request export that lists documents exceeding the request size limit."""

_SUMMARY_TABLES = ("info", "facets", "pivots", "stats", "stats_by_facet")


def export_hits(
    collection: Collection, request: SearchRequest, target: StoredTable
) -> Snapshot:
    """Write the hits of ``request`` and record ``num_found`` and ``start`` in the commit metadata.

    All hits are exported unless the request sets a page size. With no page size, offset, cursor, sort or grouping,
    hits are written directly from the scan. Otherwise the result page is written, including its ``pos`` column.
    """
    request = request.change(rows=None) if request.rows is NOT_SET else request
    response = search(collection, request)
    hits = response.hits
    if request.rows is None and not (
        request.offset or request.cursor or request.sort or request.grouping
    ):
        docs = hits.docs.select(
            *hits.columns(request.fields or collection.docs.columns)
        )
        staged = target.stage(docs, target.blank(collection))
        num_found = target.read(staged).count()
    else:
        staged = target.stage(response.page, target.blank(collection))
        num_found = hits.docs.count()
    return target.commit(
        staged, num_found=num_found, start=request.offset, complete=response.complete
    )


def export_summaries(response: SearchResponse, path: str) -> dict[str, StoredTable]:
    """Write a response's counts, facets, pivots and statistics as separate tables under ``path``."""
    tables = {}
    for name in _SUMMARY_TABLES:
        if (summary_df := getattr(response, name)) is not None:
            tables[name] = StoredTable(summary_df.sparkSession, f"{path}/{name}")
            tables[name].replace(summary_df)
    return tables


def export_pages(
    collection: Collection,
    request: SearchRequest,
    target: StoredTable,
    first_page: int = 1,
) -> DataFrame:
    """Paginate the full sorted result by the request's page size, using a single distributed sort.

    Every hit is written to ``target`` with its ``page_no`` and ``pos``. The ``cursors`` sidecar table, which is also
    returned, stores each page's ``doc_count``, the sort values of its ``first`` and ``last`` hit and the ``cursor``
    for the next page. To resume, pass that cursor in the request and the next page number as ``first_page``.
    """
    if not request.page_size or not request.sort:
        raise InvalidRequest("a walk needs a sort and a page size of at least 1")
    sort_fields = [*(term.field for term in request.sort), *collection.identity]
    full_request = request.change(
        cursor=request.cursor or BEGIN,
        rows=None,
        fields=request.fields or collection.docs.columns,
    )
    require_no_column_conflicts([*full_request.fields, *sort_fields], "page_no")
    response = search(collection, full_request.with_items(fields=sort_fields))
    page_no = call_function("div", col("pos") - 1, lit(request.page_size)) + first_page
    pages = collection.with_docs(
        target.read(target.replace(response.page.withColumn("page_no", page_no)))
    )

    sort_values = struct(*pages.columns(sort_fields))
    page_bounds_df = pages.docs.groupBy("page_no").agg(
        count("*").alias("doc_count"),
        min_by(sort_values, "pos").alias("first"),
        max_by(sort_values, "pos").alias("last"),
        F.max("pos").alias("pos"),
    )
    last_hits_df = page_bounds_df.select(
        struct("page_no", "doc_count", "first", "last").alias("_page"), "pos", "last.*"
    )
    cursors_df = Order(pages, request.sort).with_cursors(
        last_hits_df, pages.docs, "pos", full_request.cursor, "_cursor"
    )
    cursors_table = target.beside("cursors")
    cursors_table.replace(cursors_df.select("_page.*", col("_cursor").alias("cursor")))
    return cursors_table.read()


def export_update_requests(
    collection: Collection,
    fields: Sequence[str],
    target: StoredTable,
    max_bytes: int = 8 << 20,
    overwrite: bool = True,
) -> str:
    """Write ``collection`` as UTF-8 files, each containing one ready-to-post update request of at most ``max_bytes``.

    Returns the new output directory under ``target``, which is recorded as ``requests`` in the commit metadata once
    the write completes. ``overwrite`` is set on the requests and applies to the receiving server. A document that
    exceeds the limit on its own is written as a separate request. Such documents are counted in the ``oversize``
    metadata entry and listed with their ``request_bytes`` in the table of the same name.
    """
    output_dir = f"{target.path}/requests-{uuid4().hex}"
    xml_col = doc_xml(collection, fields)
    observation = Observation()
    request_size = request_bytes(col("_doc"), overwrite).alias("request_bytes")
    docs = collection.docs.select(collection.key, xml_col.alias("_doc"))
    observed_df = docs.observe(
        observation, count_if(request_size > max_bytes).alias(OVERSIZE)
    )
    pack_requests(observed_df.select("_doc"), max_bytes, overwrite).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir)
    oversize_count = observation.get[OVERSIZE]
    oversize_df = docs.where(request_size > max_bytes).select(
        collection.key, request_size
    )
    target.beside(OVERSIZE).replace(
        oversize_df if oversize_count else oversize_df.limit(0)
    )
    if oversize_count:
        logger.warning(
            "%d requests exceed %d bytes; see %s",
            oversize_count,
            max_bytes,
            target.beside(OVERSIZE).path,
        )
    return target.note(requests=output_dir, **{OVERSIZE: oversize_count}).notes[
        "requests"
    ]
