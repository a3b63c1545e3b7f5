"""Detect leaked credentials using only built-in Spark functions.

High-recall regexes extract candidates, and a random forest trained on labelled findings filters out the false
positives (Saha et al., *Secrets in source code: reducing false positives using machine learning*, 2020).
The forest is compiled into a single SQL expression. Only candidates are shuffled, never full texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline_outer,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from facetframe.collection import quoted
from facetframe.llm.columns import let, safe_ratio, text_of, unique_column_name

CONTEXT_CHARS = 48
"""Number of context characters on each side of a candidate used for feature extraction."""
_FINDING_COLUMNS = ("value", "before", "after", "path")

# Prefixes of well-known service credentials, JWTs and private keys.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
    "AIza",
)
_KNOWN_PREFIX_PATTERN = rf"^(?:{'|'.join(ISSUER_PREFIXES)}|eyJ|-----BEGIN)"

# Words commonly found in identifiers and placeholders.
DICTIONARY_WORDS = tuple("""
    access account admin api application auth base builder cache change class client code config connection content
    context controller data database default development dummy enter error event example factory fake file form
    function get handler header here host index input insert interface item key list local login manager message
    method model module name new none null number object option output page pass password path placeholder private
    production provider public read replace request resource response sample secret server service session set
    setting size source state storage string system table test text the this time token type update user value
    version view word write your
    """.split())

# Context keywords that indicate a credential, a benign identifier and a placeholder, respectively.
_SECRET_KEYWORD_PATTERN = (
    "secret|token|passw|passphrase|_pass|pwd|credential|auth|bearer|key"
)
_BENIGN_KEYWORD_PATTERN = r"sha\d|md5|hash|checksum|digest|commit|revision|integrity|etag|uuid|public|version|(?<![a-z])id\b"
_PLACEHOLDER_PATTERN = (
    r"example(?!\.[a-z])|sample|dummy|fake|placeholder|your|change|replace|xxxx"
)
_SAMPLE_PATH_PATTERN = r"(?<![a-z])(?:tests?|spec|fixtures?|mocks?|examples?|samples?|docs?|readme|lock)(?![a-z])"
_CONFIG_PATH_PATTERN = r"(?<![a-z])(?:env|config|settings|secrets?|credentials|properties|ya?ml|ini|pem)(?![a-z])"

# Match a private key through its END line or, if that is missing, through the headers and Base64 lines that follow.
_BEGIN = "-----BEGIN "
_LINE_BREAK = r"(?:\s|\\[nr])++"
_PRIVATE_KEY_BLOCK = (
    rf"{_BEGIN}[A-Z0-9 ]{{0,40}}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]++-----"
    rf"|(?:{_LINE_BREAK}[\w-]++: [^\n\\]*+)*+(?:{_LINE_BREAK}[\w+/=]{{16,}}+)*+)"
)
_URL_USER = r"://[^\s:/@]{0,64}+:"
_URL_PASSWORD = r"[^\s/@]++(?=@)"
_QUOTED, _BARE, _TOKEN = (
    r"[^\s\"']{8,}+(?=[\"'])",
    r"[\w+/!@#$%^*~-]{8,}+",
    r"[\w+/-]{20,}+",
)

# Check the name with a lookbehind from the assignment operator, as a long name is already consumed as a candidate.
_SECRET_NAME = rf"(?i:{_SECRET_KEYWORD_PATTERN})[\w.-]{{0,24}}"
_SECRET_ASSIGNMENT = (
    rf"(?=[:=])(?<={_SECRET_NAME}[\"'\]]{{0,2}}[ \t]{{0,24}})(?::=|=>|=|:(?!//))[ \t]*+"
)
_UNQUOTED_VALUE = r"(?![\"'])(?:[^\s\"',;]++|[\"',;]++(?=[^\s)\]}]))++"
# A token may have dot-separated parts and trailing "=" padding, but an "=" that assigns a value is not padding.
_TOKEN_SUFFIX = rf"(?:\.[\w-]{{8,}}+){{0,2}}(?:(?!{_SECRET_ASSIGNMENT})=(?![\"']{_QUOTED}|{_BARE})){{0,2}}"
# Don't match a whole URL, command or sentence as one candidate if that would hide an embedded credential.
_CONTAINS_CREDENTIAL = rf"[^\s\"']*?(?:{_URL_USER}{_URL_PASSWORD}|(?i:{_SECRET_KEYWORD_PATTERN})\w{{0,16}}+=[^\s\"'=]|{_BEGIN})"
_QUOTED_VALUE_TEMPLATE = r"(?![^{0}\n]*? (?:{1}|{2}))(?:[^{0}\\\n]++|\\.)++(?={0})"

# (prefix, value) regex pairs. Any value assigned to a name that contains a secret keyword is a candidate.
_CANDIDATE_PATTERNS = (
    ("", _PRIVATE_KEY_BLOCK),
    (_URL_USER, _URL_PASSWORD),
    *(
        (
            _SECRET_ASSIGNMENT + quote,
            f"(?!{_CONTAINS_CREDENTIAL})"
            + _QUOTED_VALUE_TEMPLATE.format(quote, _TOKEN, _BEGIN),
        )
        for quote in "\"'"
    ),
    (rf"(?==)(?<=[?&][\w.-]{{1,48}}){_SECRET_ASSIGNMENT}", r"[^\s\"'&]++"),
    (_SECRET_ASSIGNMENT, f"(?!{_CONTAINS_CREDENTIAL}){_UNQUOTED_VALUE}"),
    (rf">(?<={_SECRET_NAME}>)", rf"(?!{_BEGIN})[^<\n]++(?=</)"),
    (r"[:=][ \t]{0,8}+[\"']", f"(?!{_CONTAINS_CREDENTIAL}){_QUOTED}"),
    (r"(?:=|: )[ \t]{0,8}+", f"(?!{_BEGIN}){_BARE}{_TOKEN_SUFFIX}"),
    ("", rf"(?<![\w+/-]){_TOKEN}{_TOKEN_SUFFIX}"),
)
_SPLIT_DELIMITER = "\x00"
# A candidate and its prefix span at least two characters, so this many segments are enough to fill the context window.
_CONTEXT_SEGMENTS = CONTEXT_CHARS


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over a feature array ``x``. Each returns the fraction of secrets in its leaf."""

    trees: tuple[str, ...]

    def with_scores(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the mean tree prediction, to rows with ``value``, ``before``, ``after`` and ``path``."""
        features_df = findings.withColumn(
            "score",
            array(array(*extract_features(*map(text_of, _FINDING_COLUMNS)).values())),
        )
        return features_df.withColumn("score", self.scores_of("score")[0])

    def scores_of(self, features_col: str) -> Column:
        """Return one score per feature array in the array column ``features_col``."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(
    findings: DataFrame,
    *,
    trees: int = 24,
    depth: int = 11,
    max_examples: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest on findings with the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``max_examples`` rows are sampled by hash. Null strings are treated as empty and unlabelled rows are
    ignored. With no labelled rows there are no known false positives, so every candidate scores 1.
    """
    labelled = findings.select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    sample = (
        labelled.dropna(subset="label")
        .orderBy(xxhash64(*labelled.columns))
        .limit(max_examples)
    )
    features = extract_features(*map(text_of, _FINDING_COLUMNS))
    features_df = sample.select(
        "label", *(feature.alias(name) for name, feature in features.items())
    )
    training_df = (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(features_df)
        .cache()
    )
    try:
        if not training_df.count():
            return SecretForest(("1.0D",))
        # On 0/1 labels, regression trees split like classification trees and their leaves hold probabilities.
        regressor = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed
        )
        debug_strings = [
            tree.toDebugString for tree in regressor.fit(training_df).trees
        ]
    finally:
        training_df.unpersist()
    return SecretForest(
        tuple(
            _tree_to_sql(iter(debug_string.splitlines()[1:]))
            for debug_string in debug_strings
        )
    )


def find_candidates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", path: str | None = None
) -> DataFrame:
    """Return one row per candidate credential: ``key, path, start, end, value, before, after``."""
    pieces = _pieces(text_of(text))
    doc_columns = [
        quoted(key).alias("id"),
        (text_of(path) if path else lit("")).alias("path"),
    ]
    candidates = docs.select(
        *doc_columns,
        xxhash64(text_of(text)).alias("variant"),
        inline_outer(let(pieces, _candidates_with_context)),
    )
    doc_window = Window.partitionBy("id", "path", "variant").orderBy("number")
    with_offsets = (
        candidates.dropna(subset="number")
        .distinct()
        .withColumn("end", F.sum("advance").over(doc_window))
    )
    start = (col("end") - length("value")).alias("start")
    return with_offsets.select(
        col("id").alias(key), "path", start, "end", "value", "before", "after"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Return one row per candidate scoring at least ``threshold``: ``key, start, end, score, value_sha256``.

    Offsets are in code points, and ``end`` is exclusive. The secret itself is never returned. ``path`` optionally
    names the column holding each document's file path or source.

    Null texts and paths are treated as empty, and null keys are preserved. Texts are scanned in full at any length.
    Findings from duplicate rows are deduplicated. Empty input gives an empty result, and other columns are ignored.
    """
    candidates = find_candidates(docs, key=key, text=text, path=path)
    digest = sha2("value", 256).alias("value_sha256")
    scored = forest.with_scores(candidates).select(
        quoted(key), "start", "end", "score", digest
    )
    # A plain filter would be pushed down below the projection, evaluating the forest twice.
    return scored.withColumn(
        "score", explode(F.filter(array("score"), lambda score: score >= threshold))
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` would report with ``[SECRET]``, without a shuffle.

    Null texts and texts without secrets are unchanged. In redacted texts, NUL characters are also replaced by spaces.
    All rows are preserved, empty input gives an empty result, and all other columns pass through.
    """
    pieces_col, scores_col = (
        unique_column_name(docs, base_name) for base_name in ("pieces", "scores")
    )
    doc_path = text_of(path) if path else lit("")

    def build_feature_array(candidate: Column) -> Column:
        return array(
            *extract_features(
                candidate.value, candidate.before, candidate.after, doc_path
            ).values()
        )

    def redact_segment(segment: Column, index: Column) -> Column:
        is_secret = (index % 2 == 1) & (
            get(scores_col, shiftright(index, 1)) >= threshold
        )
        return when(is_secret, "[SECRET]").otherwise(segment)

    split_df = docs.withColumn(pieces_col, _pieces(text_of(text)))
    features_df = split_df.withColumn(
        scores_col,
        transform(_candidates_with_context(col(pieces_col)), build_feature_array),
    )
    redacted_text = when(
        array_max(scores_col) >= threshold,
        array_join(transform(pieces_col, redact_segment), ""),
    )
    scored = features_df.withColumn(scores_col, forest.scores_of(scores_col))
    return scored.withColumn(
        text, coalesce(redacted_text, quoted(text).cast("string"))
    ).drop(pieces_col, scores_col)


def _pieces(text: Column) -> Column:
    """Split a text into alternating plain-text and candidate segments."""
    # Every alternative starts at one of "-:=>" or at a long token, so the lookahead skips other positions quickly.
    alternatives = "|".join(
        f"({prefix})({value})" for prefix, value in _CANDIDATE_PATTERNS
    )
    pattern = rf"(?=[-:=>]|(?<![\w+/-]){_TOKEN})(?:{alternatives})"
    prefix_refs, value_refs = (
        "".join(
            f"${group}"
            for group in range(first_group, 2 * len(_CANDIDATE_PATTERNS) + 1, 2)
        )
        for first_group in (1, 2)
    )
    sanitized = replace(text, lit(_SPLIT_DELIMITER), lit(" "))
    return split(
        regexp_replace(
            sanitized,
            pattern,
            f"{prefix_refs}{_SPLIT_DELIMITER}{value_refs}{_SPLIT_DELIMITER}",
        ),
        _SPLIT_DELIMITER,
    )


def _candidates_with_context(pieces: Column) -> Column:
    """Return each candidate in the alternating ``pieces`` with its context and its end offset from the previous one's.

    The context can span other candidates, because a long name is itself a candidate and the best signal for its value.
    """
    context_chars = lit(CONTEXT_CHARS)

    def extract_edges(segment: Column) -> Column:
        return struct(
            left(segment, context_chars).alias("head"),
            right(segment, context_chars).alias("tail"),
        )

    def build_candidate(index: Column, edges: Column) -> Column:
        n_preceding = least(index, lit(_CONTEXT_SEGMENTS))
        preceding = F.slice(edges, index - n_preceding + 1, n_preceding)
        following = F.slice(edges, index + 2, _CONTEXT_SEGMENTS)
        return struct(
            index.alias("number"),
            (length(get(pieces, index - 1)) + length(get(pieces, index))).alias(
                "advance"
            ),
            get(pieces, index).alias("value"),
            right(array_join(preceding.tail, ""), context_chars).alias("before"),
            left(array_join(following.head, ""), context_chars).alias("after"),
        )

    def build_candidates(edges: Column) -> Column:
        return transform(
            sequence(lit(1), size(pieces) - 2, lit(2)),
            lambda index: build_candidate(index, edges),
        )

    return when(
        size(pieces) > 1, let(transform(pieces, extract_edges), build_candidates)
    )


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return a candidate's feature columns, keyed by name. Only context on the same line is used."""
    path = lower(path)
    before = lower(substring_index(before, "\n", -1))
    context = concat_ws(" ", before, lower(substring_index(after, "\n", 1)))
    variable_name = regexp_extract(before, r"([\w.-]+)\W*$", 1)

    def coverage_ratio(pattern: str) -> Column:
        return 1 - safe_ratio(length(regexp_replace(value, pattern, "")), length(value))

    def transition_ratio(delta: int) -> Column:
        def count_transitions(codes: Column) -> Column:
            return size(
                F.filter(
                    codes, lambda code, index: code - get(codes, index - 1) == delta
                )
            )

        return safe_ratio(
            let(
                transform(split(value, ""), lambda character: F.ascii(character)),
                count_transitions,
            ),
            length(value),
        )

    features = {
        "length": length(value),
        "class_transitions": safe_ratio(
            regexp_count(value, lit(r"[a-z]+|[A-Z]+|\d+|[\W_]+")) - 1, length(value)
        ),
        "repeating_transitions": transition_ratio(0),
        "counting_transitions": transition_ratio(1),
        "digit_share": coverage_ratio(r"\d"),
        "hexadecimal_share": coverage_ratio(r"\p{XDigit}"),
        "separator_share": coverage_ratio(r"[-_./:]"),
        "symbol_share": coverage_ratio(r"[!@#$%^&*~]"),
        "plain_word_share": coverage_ratio(r"(?<!\S)[A-Z]?[a-z]++[.,?!]?(?:\s|$)"),
        "is_code": value.rlike(
            r"^(?:[a-z_][\w.]{2,}[(\[](?:[\"')]|[a-z_]+\b)|\$[A-Z_]+$|(?i:true|false|null|none)$)"
        ),
        "dictionary_coverage": coverage_ratio(
            f"(?i){'|'.join(sorted(DICTIONARY_WORDS, key=len, reverse=True))}"
        ),
        "has_known_start": value.rlike(_KNOWN_PREFIX_PATTERN),
        "is_placeholder": lower(value).rlike(
            rf"{_PLACEHOLDER_PATTERN}|^(?:\$?\{{|<).*[}}>]$"
        ),
        "is_assigned": before.rlike(r"[:=>]\s*[\"']?$"),
        "is_quoted": before.rlike(r"[\"'>]$"),
        "is_in_url": before.rlike(f"{_URL_USER}$"),
        "named_as_secret": variable_name.rlike(_SECRET_KEYWORD_PATTERN),
        "named_as_password": variable_name.rlike(
            r"(?:pass(?:word|wd|phrase)?|pwd|secret)$"
        ),
        "named_as_harmless": variable_name.rlike(_BENIGN_KEYWORD_PATTERN),
        "secret_words_near": regexp_count(context, lit(_SECRET_KEYWORD_PATTERN)),
        "harmless_words_near": regexp_count(context, lit(_BENIGN_KEYWORD_PATTERN)),
        "example_words_near": regexp_count(context, lit(_PLACEHOLDER_PATTERN)),
        "in_sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "in_settings_path": path.rlike(_CONFIG_PATH_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume one subtree of Spark's ``toDebugString`` output, a leaf or a split with two branches, and return its SQL."""
    line = next(lines).strip()
    if split_match := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        if_true = _tree_to_sql(lines)
        next(lines)
        return f"if(x[{split_match[1]}] <= {split_match[2]}D, {if_true}, {_tree_to_sql(lines)})"
    return f"{float(line.removeprefix('Predict: '))}D"
