"""Storage layouts that reduce the data scanned: an inverted text index and clustered blocks for range queries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetframe.index.maintenance import build_index, update_index
from facetframe.index.searching import search_index
from facetframe.jobs.clustering import DEFAULT_BLOCK_DOCS, cluster
from facetframe.plans.predicates import field
from facetframe.plans.request import SearchRequest
from facetframe.queries.sql_fragments import holds, postings, tokens, bm25_scores_sql
from facetframe.queries.tables import get_or_init_messages_table
from facetframe.sources.store import FILE

# With fewer blocks, data skipping may be ineffective for a range filter on only one of two clustering fields.
_MIN_BLOCKS = 64


def build_text_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an inverted index on titles and bodies, then read back its postings with term positions."""
    index = build_index(get_or_init_messages_table(spark, data_dir, out_dir))
    return index.listing().select(
        "field_name", "term", "id", "positions", "field_length"
    )


BUILD_TEXT_INDEX_SQL = (
    f"SELECT field_name, term, id, positions, field_length FROM {postings('messages')}"
)


def search_text_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 100 hits for a term, phrase and wildcard query using only the index, building it if needed."""
    query = field("body").any_of(["humidity", "timeout", "link down"]) & field(
        "title"
    ).differs_from("*beat")
    index = update_index(get_or_init_messages_table(spark, data_dir, out_dir))
    return search_index(
        index, SearchRequest(query, fields=["id", "score"], rows=100)
    ).page


SEARCH_TEXT_INDEX_SQL = f"""
    WITH allowed AS (
        SELECT id, {holds("body", "link down")} AS has_phrase FROM messages
        WHERE len(list_filter({tokens("title")}, lambda word: word LIKE '%beat')) = 0
    ), scored AS (
        SELECT id, round(sum(score), 6) AS score FROM {bm25_scores_sql("body")} JOIN allowed USING (id)
        WHERE word IN ('humidity', 'timeout') OR (word IN ('link', 'down') AND has_phrase) GROUP BY id
    )
    SELECT row_number() OVER (ORDER BY score DESC, id) AS pos, id, score FROM scored QUALIFY pos <= 100
"""


def cluster_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: Sequence[str] = ("sent_at", "duration_ms"),
    block_docs: int | None = None,
) -> DataFrame:
    """Cluster messages into blocks for data skipping on ``fields`` and return each message with its block name."""
    store = get_or_init_messages_table(spark, data_dir, out_dir)
    block_docs = (
        block_docs
        or min(math.ceil(store.read().count() / _MIN_BLOCKS), DEFAULT_BLOCK_DOCS)
        or 1
    )
    clustered_df = store.read(cluster(store, fields, block_docs), located=True)
    return clustered_df.select(
        "id",
        "shard",
        "sent_at",
        "duration_ms",
        "title",
        col(FILE)["name"].alias("block_name"),
    )
