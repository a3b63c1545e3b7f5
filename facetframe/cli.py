"""The command line: search a collection, run a ready-made query, or maintain a stored collection."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from facetframe.collection import Collection
from facetframe.errors import CollectionNotFound, InvalidRequest, UpdateFailed
from facetframe.index.maintenance import (
    get_index_table,
    merge_recent_postings,
    update_index,
)
from facetframe.jobs.clustering import DEFAULT_BLOCK_DOCS, cluster
from facetframe.jobs.shards import compact, describe_shards
from facetframe.jobs.stored_search import search_stored
from facetframe.operators.search import search
from facetframe.plans.request import SearchRequest
from facetframe.plans.syntax import parse_query, parse_sort
from facetframe.queries import get_query_registry
from facetframe.session import build_session
from facetframe.sources.store import StoredTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Results are printed as JSON Lines."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (InvalidRequest, CollectionNotFound, UpdateFailed) as error:
        print(f"facetframe: {error}", file=sys.stderr)
        return 1
    return 0


def _search(options: argparse.Namespace) -> None:
    store = StoredTable(build_session(options.local), options.location)
    collection = (
        store.open()
        if store.exists()
        else _load_parquet_collection(store.spark, options)
    )
    request = SearchRequest(
        parse_query(options.query, collection),
        filters=[parse_query(text, collection) for text in options.filter],
        shards=options.shards,
        fields=options.fields or [collection.key, "score"],
        sort=parse_sort(options.sort),
        rows=options.rows,
        start=options.start,
        cursor=options.cursor,
        facets=options.facets,
        time_allowed=(
            None if options.seconds is None else timedelta(seconds=options.seconds)
        ),
    )
    response = (
        search_stored(store, request, keep_statistics=False)
        if store.exists()
        else search(collection, request)
    )
    _print_json_lines(response.page.orderBy("pos"))
    if response.facets is not None:
        _print_json_lines(response.facets.orderBy("field_name", "pos"))
    if response.next_cursor is not None:
        print(f"next cursor: {response.next_cursor}", file=sys.stderr)
    if not response.complete:
        print("the allowed time ran out; the result is incomplete", file=sys.stderr)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = get_query_registry().get(options.name)
    if query is None:
        raise InvalidRequest(
            f"there is no query {options.name!r}; see 'facetframe list'"
        )
    spark = build_session(options.local)
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.data_dir, out_dir=options.out)
        if accepts_out_dir
        else query(spark, options.data_dir)
    )
    if options.out:
        StoredTable(spark, f"{options.out}/result").replace(result_df)
    else:
        _print_json_lines(result_df.limit(options.rows))


def _run_compaction(options: argparse.Namespace) -> None:
    store = StoredTable(build_session(options.local), options.location)
    compact(store, options.max_files, file_bytes=options.file_bytes, sort=options.sort)
    _print_json_lines(describe_shards(store))


def _index(options: argparse.Namespace) -> None:
    store = StoredTable(build_session(options.local), options.location)
    if not options.only_merge:
        update_index(store)
    print(
        json.dumps(
            {
                "indexed_commit": merge_recent_postings(
                    get_index_table(store), options.merge_share
                ).of_commit
            }
        )
    )


def _run_clustering(options: argparse.Namespace) -> None:
    store = StoredTable(build_session(options.local), options.location)
    print(
        json.dumps(
            {"commit": cluster(store, options.fields, options.block_docs).number}
        )
    )


def _load_parquet_collection(
    spark: SparkSession, options: argparse.Namespace
) -> Collection:
    try:
        docs = spark.read.parquet(options.location)
    except AnalysisException as error:
        raise CollectionNotFound(
            f"no collection at {options.location}: {error.getMessage()}"
        ) from None
    return Collection(docs, options.key, options.texts, default_fields=options.texts)


def _print_json_lines(rows: DataFrame) -> None:
    for (line,) in rows.select(to_json(struct("*"))).toLocalIterator():
        print(line)


def _parse_comma_separated(text: str) -> list[str]:
    return [name for name in text.split(",") if name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="facetframe", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    search_parser = subparsers.add_parser(
        "search", help="print a page of the hits of a query string"
    )
    search_parser.set_defaults(command=_search)
    search_parser.add_argument(
        "location", help="a stored collection, or a Parquet file or folder"
    )
    search_parser.add_argument(
        "query",
        help="such as '(fan AND severity:[3 TO *])'; put -- before a leading minus",
    )
    search_parser.add_argument(
        "--filter",
        action="append",
        default=[],
        help="a query that does not affect the score",
    )
    search_parser.add_argument(
        "--shards",
        type=_parse_comma_separated,
        default=[],
        help="the shards to search, joined by commas",
    )
    search_parser.add_argument(
        "--fields",
        type=_parse_comma_separated,
        default=[],
        help="the fields to print (default: key and score)",
    )
    search_parser.add_argument(
        "--facets",
        type=_parse_comma_separated,
        default=[],
        help="fields whose values are counted",
    )
    search_parser.add_argument(
        "--sort", help="for example 'severity desc,sent_at asc' (default: by score)"
    )
    search_parser.add_argument("--rows", type=int, default=10, help="the page size")
    search_parser.add_argument("--start", type=int, help="how many hits to skip")
    search_parser.add_argument(
        "--cursor", help="'*' to begin, or the next cursor of the previous page"
    )
    search_parser.add_argument(
        "--seconds", type=float, help="the time allowed for finding hits"
    )
    search_parser.add_argument(
        "--key", default="id", help="for plain Parquet: the key field"
    )
    search_parser.add_argument(
        "--texts",
        type=_parse_comma_separated,
        default=["title", "body"],
        help="for plain Parquet: the text fields",
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made query")
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("name")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "--out", help="the folder for the whole result and for what the job writes"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --out"
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge the files of a collection that is stored by shard"
    )
    compact_parser.set_defaults(command=_run_compaction)
    compact_parser.add_argument("location")
    compact_parser.add_argument(
        "--max-files", type=int, default=1, help="the most files that a shard may keep"
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        help="give large shards as many files of this size as they need",
    )
    compact_parser.add_argument(
        "--sort", action="store_true", help="sort each file by key"
    )

    index_parser = subparsers.add_parser(
        "index",
        help="build the text index of a stored collection, or bring it up to date",
    )
    index_parser.set_defaults(command=_index)
    index_parser.add_argument("location")
    index_parser.add_argument(
        "--merge-share",
        type=float,
        default=0.1,
        help="merge recent postings beyond this share",
    )
    index_parser.add_argument(
        "--only-merge",
        action="store_true",
        help="for an index that a stream keeps current",
    )

    cluster_parser = subparsers.add_parser(
        "cluster", help="rewrite a stored collection into blocks that ranges can skip"
    )
    cluster_parser.set_defaults(command=_run_clustering)
    cluster_parser.add_argument("location")
    cluster_parser.add_argument(
        "fields",
        type=_parse_comma_separated,
        help="the fields that ranges are asked of, joined by commas",
    )
    cluster_parser.add_argument(
        "--block-docs",
        type=int,
        default=DEFAULT_BLOCK_DOCS,
        help="the documents in a block",
    )
    return parser
