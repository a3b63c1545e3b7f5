"""DuckDB SQL fragments shared by the ``_SQL`` constants."""

DEDUPED_CHANGES = "(SELECT DISTINCT ON (seq) * FROM change_log WHERE op IN ('add', 'delete') AND id IS NOT NULL)"

LATEST_CHANGES = (
    f"(FROM {DEDUPED_CHANGES} QUALIFY seq = max(seq) OVER (PARTITION BY id))"
)

LATEST_COMMITTED_CHANGES = f"""(
    SELECT c.* FROM {DEDUPED_CHANGES} c
    ASOF JOIN (SELECT DISTINCT seq, op FROM change_log WHERE op IN ('commit', 'rollback')) m ON c.seq < m.seq
    WHERE m.op = 'commit' QUALIFY c.seq = max(c.seq) OVER (PARTITION BY c.id)
)"""


def tokens(text_col: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[\p{{L}}\p{{N}}]+')"


def holds(text_col: str, phrase: str) -> str:
    """Return a phrase-match predicate on ``text_col``. ``phrase`` must be lowercase and space-separated."""
    return f"contains(concat(' ', array_to_string({tokens(text_col)}, ' '), ' '), ' {phrase} ')"


def has(array_col: str, value: str) -> str:
    return f"coalesce(list_contains({array_col}, '{value}'), false)"


def utc_text(time: str) -> str:
    return f"strftime({time}, '%Y-%m-%dT%H:%M:%SZ')"


def facet(hits_table: str, field_exprs: dict[str, str]) -> str:
    """Return a subquery of ``field_name, facet_value, doc_count, pos``, given a list expression per field name."""
    values_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS field_name, unnest(list_distinct({list_expr}))::VARCHAR AS facet_value FROM {hits_table}"
        for name, list_expr in field_exprs.items()
    )
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY doc_count DESC, facet_value) AS pos
        FROM (SELECT *, count(*) AS doc_count FROM ({values_sql}) WHERE facet_value IS NOT NULL GROUP BY ALL)
    )"""


def bm25_scores_sql(text_col: str) -> str:
    """Return a subquery of ``id, word, score`` with the BM25 score of each term in ``text_col`` per message."""
    return f"""(
        WITH words AS (SELECT id, unnest({tokens(text_col)}) AS word FROM messages),
             totals AS (SELECT count(DISTINCT id) AS n, count(*) / count(DISTINCT id) AS avgdl FROM words),
             counts AS (
                 SELECT id, word, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS dl,
                        count(*) OVER (PARTITION BY word) AS df
                 FROM words GROUP BY id, word
             )
        SELECT id, word,
               ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
        FROM counts, totals
    )"""


def postings(docs_table: str) -> str:
    """Return a subquery of ``field_name, term, id, doc_version, positions, field_length`` for titles and bodies."""
    tokenized_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS field_name, id, doc_version, {tokens(name)} AS words FROM {docs_table}"
        for name in ("title", "body")
    )
    return f"""(
        SELECT field_name, term, id, doc_version, list(place::INTEGER ORDER BY place) AS positions, field_length FROM (
            SELECT * EXCLUDE (words), unnest(words) AS term, generate_subscripts(words, 1) AS place,
                   len(words)::INTEGER AS field_length
            FROM ({tokenized_sql})
        ) GROUP BY ALL
    )"""


def json_object(text_col: str) -> str:
    return f"CASE WHEN json_type(try_cast({text_col} AS JSON)) = 'OBJECT' THEN try_cast({text_col} AS JSON) END"


def json_string(json_col: str, key: str) -> str:
    return f"CASE WHEN json_type({json_col}, '$.{key}') = 'VARCHAR' THEN {json_col} ->> '$.{key}' END"


def json_integer(json_col: str, key: str) -> str:
    is_integer = f"json_type({json_col}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({json_col} ->> '$.{key}' AS BIGINT) END"
    )


PARSED_FIELD_MAPS = rf"""(
    SELECT seq, doc,
           nullif({json_string("doc", "id")}, '') AS id,
           {json_string("doc", "message_type")} AS message_type,
           {json_string("doc", "title")} AS title,
           CASE WHEN json_type(doc, '$.severity') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                 AND regexp_full_match(doc ->> '$.severity', '-?[0-9]+')
                THEN try_cast(doc ->> '$.severity' AS INTEGER) END AS severity,
           CASE WHEN {utc_text("try_strptime(doc ->> '$.sent_at', '%Y-%m-%dT%H:%M:%SZ')")} = (doc ->> '$.sent_at')
                THEN try_strptime(doc ->> '$.sent_at', '%Y-%m-%dT%H:%M:%SZ') END AS sent_at,
           severity IS NULL AND (doc ->> '$.severity') IS NOT NULL AS bad_severity,
           sent_at IS NULL AND (doc ->> '$.sent_at') IS NOT NULL AS bad_time
    FROM (SELECT DISTINCT seq, {json_object("payload")} AS doc FROM incoming_docs)
)"""
