"""Document matching queries: field predicates, boolean combinations and lookup table filters."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from facetframe.operators import joins
from facetframe.operators.multi_search import matches
from facetframe.operators.navigation import follow_links
from facetframe.plans.predicates import (
    EVERYTHING,
    all_of,
    any_of,
    default_field,
    field,
    negate,
    sql,
)
from facetframe.plans.syntax import parse_query
from facetframe.queries.sql_fragments import has, holds, tokens
from facetframe.queries.tables import messages, read_value_list

SEVERE_ALARM = field("message_type").matches("alarm") & field("severity").at_least(6)


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages using the match-all query."""
    return (
        messages(spark, data_dir)
        .where(EVERYTHING)
        .docs.select("id", "device", "message_type", "sent_at", "title")
    )


SCAN_COLLECTION_SQL = "SELECT id, device, message_type, sent_at, title FROM messages"


def scan_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages and their versions from selected shards. Duplicate and unknown shard names are ignored."""
    hits = messages(spark, data_dir).in_shards(
        ["shard1", "shard3", "shard3", "shard99"]
    )
    return hits.docs.select("id", "shard", hits.version(), "device", "sent_at")


SCAN_SHARDS_SQL = """
    SELECT id, shard, coalesce(doc_version, -1) AS doc_version, device, sent_at
    FROM messages WHERE shard IN ('shard1', 'shard3', 'shard99')
"""


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return config changes in the north region where ``acked`` is false, excluding the core gateway."""
    query = all_of(
        field("message_type").matches("config change"),
        field("origin.region").matches("north"),
        field("acked").matches(False),
        field("device").differs_from("gateway-core"),
    )
    return (
        messages(spark, data_dir)
        .where(query)
        .docs.select("id", "device", "severity", "origin.site")
    )


MATCH_EXACT_SQL = """
    SELECT id, device, severity, origin.site FROM messages
    WHERE message_type = 'config change' AND origin.region = 'north' AND NOT acked
      AND device IS DISTINCT FROM 'gateway-core'
"""


def match_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages except status reports. Unlike SQL's ``<>``, this keeps messages with a null type."""
    hits = messages(spark, data_dir).where(field("message_type").differs_from("status"))
    return hits.docs.select("id", "message_type")


MATCH_NOT_EQUAL_SQL = (
    "SELECT id, message_type FROM messages WHERE message_type IS DISTINCT FROM 'status'"
)


def match_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose body contains the term, for each of five terms in different scripts and cases."""
    queries = {
        term.lower(): field("body").matches(term)
        for term in ("Timeout", "RÉSEAU", "СБОЙ", "障害", "404")
    }
    return matches(messages(spark, data_dir), queries, "term").select("term", "id")


MATCH_TERM_SQL = f"""
    SELECT DISTINCT term, id FROM (SELECT unnest({tokens("body")}) AS term, id FROM messages)
    WHERE term IN ('timeout', 'réseau', 'сбой', '障害', '404')
"""


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose body contains the phrase "link down", ignoring case and token separators."""
    return (
        messages(spark, data_dir)
        .where(field("body").matches("Link Down"))
        .docs.select("id", "title")
    )


MATCH_PHRASE_SQL = f"SELECT id, title FROM messages WHERE {holds('body', 'link down')}"


def match_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages where a body token, the device or a tag matches a wildcard pattern, with a flag per field."""
    collection = messages(spark, data_dir)
    predicates = {
        "in_body": field("body").matches("Re?o*ed"),
        "in_device": field("device").matches("relay-*1-??"),
        "in_tags": field("tags").matches("*t_*"),
    }
    flags = [
        predicate.flag(collection).alias(name) for name, predicate in predicates.items()
    ]
    return collection.where(any_of(*predicates.values())).docs.select("id", *flags)


MATCH_WILDCARD_SQL = f"""
    SELECT id,
           len(list_filter({tokens("body")}, lambda word: word LIKE 're_o%ed')) > 0 AS in_body,
           coalesce(device LIKE 'relay-%1-__', false) AS in_device,
           coalesce(len(list_filter(tags, lambda tag: contains(tag, 't_'))) > 0, false) AS in_tags
    FROM messages WHERE in_body OR in_device OR in_tags
"""


def match_default_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that match "reboot" but not "power" in the default fields (tags, title and body)."""
    collection = replace(
        messages(spark, data_dir), default_fields=("tags", "title", "body")
    )
    query = default_field().matches("reboot") & default_field().differs_from("power")
    return collection.where(query).docs.select("id", "title")


MATCH_DEFAULT_FIELD_SQL = f"""
    SELECT id, title FROM messages
    WHERE ({holds("title", "reboot")} OR {holds("body", "reboot")} OR {has("tags", "reboot")})
      AND NOT ({holds("title", "power")} OR {holds("body", "power")} OR {has("tags", "power")})
"""


def match_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent messages with at least one fault code between 400 and 699, inclusive."""
    query = field("tags").matches("urgent") & field("codes").between(400, 699)
    return messages(spark, data_dir).where(query).docs.select("id", "tags", "codes")


MATCH_MULTIVALUED_SQL = f"""
    SELECT id, tags, codes FROM messages
    WHERE {has("tags", "urgent")} AND len(list_filter(codes, lambda code: code BETWEEN 400 AND 699)) > 0
"""


def match_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages of selected types whose body contains any of the listed terms or phrases."""
    query = all_of(
        field("message_type").any_of(["audit", "link state", "Alarm"]),
        field("body").any_of(["overheat", "power supply", "--"]),
    )
    return messages(spark, data_dir).where(query).docs.select("id", "message_type")


MATCH_ANY_OF_SQL = f"""
    SELECT id, message_type FROM messages
    WHERE message_type IN ('audit', 'link state', 'Alarm')
      AND ({holds("body", "overheat")} OR {holds("body", "power supply")})
"""


def match_none_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude messages with a low severity or a routine tag. A missing value does not exclude a message."""
    query = field("severity").none_of([0, 1, 2]) & field("tags").none_of(
        ["network", "planned", "night shift"]
    )
    return messages(spark, data_dir).where(query).docs.select("id", "severity", "tags")


MATCH_NONE_OF_SQL = """
    SELECT id, severity, tags FROM messages
    WHERE coalesce(severity NOT IN (0, 1, 2), true)
      AND NOT coalesce(list_has_any(tags, ['network', 'planned', 'night shift']), false)
"""


def match_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter messages by inclusive ranges on timestamp, numeric and keyword fields."""
    query = all_of(
        field("sent_at").between(datetime(2024, 2, 1), datetime(2024, 5, 1)),
        field("duration_ms").between(100, 30_000),
        field("device").between("gateway-core", "relay"),
    )
    return (
        messages(spark, data_dir)
        .where(query)
        .docs.select("id", "sent_at", "duration_ms", "device")
    )


MATCH_RANGE_SQL = """
    SELECT id, sent_at, duration_ms, device FROM messages
    WHERE sent_at BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-05-01'
      AND duration_ms BETWEEN 100 AND 30000 AND device BETWEEN 'gateway-core' AND 'relay'
"""


def match_range_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weak-signal messages sent since April 2024, using two open-ended ranges."""
    query = field("sent_at").between(datetime(2024, 4, 1), "*") & field(
        "signal_db"
    ).between("*", -70.0)
    return (
        messages(spark, data_dir).where(query).docs.select("id", "sent_at", "signal_db")
    )


MATCH_RANGE_OPEN_SQL = """
    SELECT id, sent_at, signal_db FROM messages
    WHERE sent_at >= TIMESTAMP '2024-04-01' AND signal_db <= -70 AND NOT isnan(signal_db)
"""

_SCALAR_FIELDS = (
    "device",
    "message_type",
    "severity",
    "sent_at",
    "acked",
    "origin.site",
)
_ARRAY_FIELDS = ("tags", "codes")


def match_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages with and without a value for each field."""
    collection = messages(spark, data_dir)
    field_stats = []
    for name in (*_SCALAR_FIELDS, *_ARRAY_FIELDS):
        present_count = count_if(field(name).exists().condition(collection))
        counts = present_count.alias("with_value"), (count("*") - present_count).alias(
            "without_value"
        )
        field_stats.append(struct(lit(name).alias("field_name"), *counts))
    return collection.docs.agg(array(*field_stats).alias("rows")).select(inline("rows"))


MATCH_EXISTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count({value}) AS with_value, count(*) - with_value AS without_value FROM messages
    """
    for name, value in [
        *zip(_SCALAR_FIELDS, _SCALAR_FIELDS),
        *((n, f"list_any_value({n})") for n in _ARRAY_FIELDS),
    ]
)


def match_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have a device but are missing tags or a site, with a flag for each missing field."""
    collection = messages(spark, data_dir)
    missing_tags = field("tags").is_missing()
    missing_site = field("origin.site").is_missing()
    hits = collection.where(field("device").exists() & (missing_tags | missing_site))
    flags = [
        missing_tags.flag(collection).alias("lacks_tags"),
        missing_site.flag(collection).alias("lacks_site"),
    ]
    return hits.docs.select("id", "device", *flags)


MATCH_MISSING_SQL = """
    SELECT id, device, coalesce(list_count(tags), 0) = 0 AS lacks_tags, origin.site IS NULL AS lacks_site
    FROM messages WHERE device IS NOT NULL AND (lacks_tags OR lacks_site)
"""


def bool_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have severity 3 or higher, the "network" tag and "link" in the title."""
    query = all_of(
        field("severity").at_least(3),
        field("tags").matches("network"),
        field("title").matches("link"),
    )
    return messages(spark, data_dir).where(query).docs.select("id", "severity", "title")


BOOL_AND_SQL = f"""
    SELECT id, severity, title FROM messages
    WHERE severity >= 3 AND {has("tags", "network")} AND {holds("title", "link")}
"""

_NEEDS_ATTENTION = any_of(
    field("severity").matches(7),
    field("tags").matches("urgent"),
    field("acked").matches(False),
)
_NEEDS_ATTENTION_CONDITION = (
    f"coalesce(severity = 7 OR {has('tags', 'urgent')} OR NOT acked, false)"
)


def bool_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that need attention: severity 7, tagged urgent, or with ``acked`` set to false."""
    return (
        messages(spark, data_dir)
        .where(_NEEDS_ATTENTION)
        .docs.select("id", "severity", "acked")
    )


BOOL_OR_SQL = (
    f"SELECT id, severity, acked FROM messages WHERE {_NEEDS_ATTENTION_CONDITION}"
)


def bool_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact complement of :func:`bool_or`, including messages with null fields."""
    return (
        messages(spark, data_dir)
        .where(~_NEEDS_ATTENTION)
        .docs.select("id", "severity", "acked")
    )


BOOL_NOT_SQL = (
    f"SELECT id, severity, acked FROM messages WHERE NOT {_NEEDS_ATTENTION_CONDITION}"
)


def bool_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter messages with nested AND, OR and NOT clauses, including a negation inside an OR."""
    query = all_of(
        field("message_type").differs_from("status"),
        ~(field("severity").at_most(2) | field("tags").matches("planned")),
        ~field("acked").matches(True)
        | field("duration_ms").between(300, 500)
        | field("body").matches("fan"),
    )
    return (
        messages(spark, data_dir)
        .where(query)
        .docs.select("id", "message_type", "severity", "acked")
    )


BOOL_NESTED_SQL = f"""
    SELECT id, message_type, severity, acked FROM messages
    WHERE message_type IS DISTINCT FROM 'status'
      AND ({holds("body", "fan")} OR acked IS NOT TRUE OR duration_ms BETWEEN 300 AND 500)
      AND NOT (coalesce(severity <= 2, false) OR {has("tags", "planned")})
"""


def optional_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three queries with empty clauses (blank form inputs), which are ignored rather than treated as true/false."""
    collection = messages(spark, data_dir)
    queries = {
        "and": all_of(
            field("message_type").matches("alarm"),
            None,
            field("device").any_of([]),
            negate(any_of()),
        ),
        "or": any_of(
            field("severity").matches(7),
            parse_query("", collection),
            field("tags").none_of([]),
            all_of(),
        ),
        "nothing": negate(all_of(None, field("device").any_of([]))),
    }
    return matches(collection, queries, "query_name").select("query_name", "id")


OPTIONAL_CLAUSES_SQL = """
    SELECT 'and' AS query_name, id FROM messages WHERE message_type = 'alarm'
    UNION ALL SELECT 'or', id FROM messages WHERE severity = 7
    UNION ALL SELECT 'nothing', id FROM messages
"""


def raw_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow network messages not from an even-numbered rack, combining raw SQL with a field predicate."""
    query = (
        sql("duration_ms > 100 * severity")
        & ~sql("origin.rack % 2 = 0")
        & field("tags").matches("network")
    )
    return (
        messages(spark, data_dir)
        .where(query)
        .docs.select("id", "duration_ms", "severity", "origin.rack")
    )


RAW_PREDICATE_SQL = f"""
    SELECT id, duration_ms, severity, origin.rack FROM messages
    WHERE duration_ms > 100 * severity::BIGINT AND (origin.rack % 2 = 0) IS NOT TRUE AND {has("tags", "network")}
"""


def any_of_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from watched devices using a semi join, since the device list is too large to inline."""
    hits = joins.any_of_table(
        messages(spark, data_dir),
        "device",
        read_value_list(spark, data_dir, "watched_devices"),
    )
    return hits.docs.select("id", "device", "severity")


ANY_OF_TABLE_SQL = """
    SELECT id, device, severity FROM messages
    WHERE EXISTS (FROM value_lists WHERE list_name = 'watched_devices' AND list_value = device)
"""


def none_of_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that are neither reviewed nor from a watched device, using anti joins."""
    unreviewed = joins.none_of_table(
        messages(spark, data_dir),
        "id",
        read_value_list(spark, data_dir, "reviewed_ids"),
    )
    hits = joins.none_of_table(
        unreviewed, "device", read_value_list(spark, data_dir, "watched_devices")
    )
    return hits.docs.select("id", "device", "severity")


NONE_OF_TABLE_SQL = """
    SELECT id, device, severity FROM messages
    WHERE NOT EXISTS (FROM value_lists WHERE list_name = 'reviewed_ids' AND list_value = id)
      AND NOT EXISTS (FROM value_lists WHERE list_name = 'watched_devices' AND list_value = device)
"""


def subquery_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unacknowledged messages from incidents with a severe power alarm, using a subquery for the thread ids."""
    collection = messages(spark, data_dir)
    thread_ids_df = collection.where(
        SEVERE_ALARM & field("body").matches("power")
    ).docs.select("thread_id")
    hits = joins.any_of_table(
        collection.where(field("acked").differs_from(True)), "thread_id", thread_ids_df
    )
    return hits.docs.select("id", "thread_id", "message_type", "sent_at")


SUBQUERY_SEARCH_SQL = f"""
    SELECT id, thread_id, message_type, sent_at FROM messages
    WHERE acked IS NOT TRUE AND thread_id IN (
        SELECT thread_id FROM messages WHERE message_type = 'alarm' AND severity >= 6 AND {holds("body", "power")}
    )
"""


def follow_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severe alarms and all messages reachable through ``caused_by``, each with its minimum hop count."""
    return follow_links(messages(spark, data_dir), SEVERE_ALARM, "caused_by").select(
        "id", "message_type", "hops"
    )


FOLLOW_REFERENCES_SQL = """
    WITH RECURSIVE walks AS (
        SELECT id, message_type, caused_by, [id] AS visited
        FROM messages WHERE message_type = 'alarm' AND severity >= 6
        UNION ALL
        SELECT m.id, m.message_type, m.caused_by, list_append(w.visited, m.id)
        FROM walks w JOIN messages m ON m.id = w.caused_by WHERE NOT list_contains(w.visited, m.id)
    )
    SELECT id, message_type, (min(len(visited)) - 1)::INTEGER AS hops FROM walks GROUP BY ALL
"""
