"""Queries that run the corpus operators with production parameters on full tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from facetframe.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    merge_conversation_parts,
)
from facetframe.llm.collocations import mine_collocations
from facetframe.llm.columns import (
    let,
    safe_ratio,
    text_of,
    with_struct_fields,
    split_words,
)
from facetframe.llm.decontamination import find_contamination
from facetframe.llm.fill_in_middle import (
    fill_in_middle,
    prepare_texts,
    restore_original,
)
from facetframe.llm.frames import sha256_frames
from facetframe.llm.html_examples import generate_synthetic_pages
from facetframe.llm.html_extraction import extract_main_text, train_content_model
from facetframe.llm.mixing import mix_sources
from facetframe.llm.packing import Resources, pack_pieces
from facetframe.llm.pii import PATTERN_KINDS, find_personal_data, train_tagger
from facetframe.llm.pii_examples import generate_synthetic_examples
from facetframe.llm.quality_classifier import score_quality, train_quality_model
from facetframe.llm.quality_rules import apply_quality_rules
from facetframe.llm.secret_examples import generate_synthetic_findings
from facetframe.llm.secret_scan import scan_secrets, train_forest
from facetframe.llm.simhash import find_near_duplicate_groups
from facetframe.llm.substring_dedup import remove_duplicate_substrings
from facetframe.llm.token_ids import tokenize_into_chunks
from facetframe.operators.ranking import number_rows
from facetframe.scratch import checkpoint


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_size_and_diversity(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the word count) and ``variety`` (the ratio of distinct words, used as the quality weight)."""

    def compute_word_stats(words: Column) -> Column:
        distinct_ratio = safe_ratio(size(array_distinct(words)), size(words))
        return struct(
            size(words).cast("bigint").alias("size"), distinct_ratio.alias("variety")
        )

    return with_struct_fields(
        docs, let(split_words(text_of("text")), compute_word_stats)
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, ordered by name with nulls last."""
    ranked_sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return ranked_sources.select("source", ((col("place") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    doc_stats = checkpoint(with_size_and_diversity(docs).drop("text"))
    mixed = mix_sources(
        doc_stats, assign_cyclic_weights(doc_stats), max_epochs=3, quality="variety"
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and the loss text parsed back from the output."""
    conversations = merge_conversation_parts(format_conversations(turns))
    parsed = conversations.withColumns(
        {"turns": parse_turns(col("text")), "loss": extract_loss_text(col("segments"))}
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "status",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag it as contaminated at 5% coverage or more."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents, without manual labels, and score each document."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules. ``base_failed`` flags documents that are too short or too repetitive."""
    base_failed = arrays_overlap("failed_rules", lit(["words", "repeated_word_share"]))
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of 3-word shingles, transitively linking those within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the spans matched by the strict patterns."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    tagged_docs = find_personal_data(
        read_table(spark, data_dir, "documents"),
        train_tagger(generate_synthetic_examples(spark)),
    )
    return tagged_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets and score of each detected credential, using the document's source as its path."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        train_forest(generate_synthetic_findings(spark)),
        path="source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_content_model(generate_synthetic_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning per-document removal counts and a hash of the remaining bytes."""
    n_bytes = octet_length(text_of("text")).cast("bigint")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents, and hash each output and the text restored from it."""
    prepared = prepare_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return fill_in_middle(prepared, seed=42, percent=50, spm_percent=80).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha256_frames(col("output")).alias("output_sha256"),
        sha256_frames(restore_original(col("output"), col("form"))).alias(
            "restored_sha256"
        ),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into as few 2,048-token sequences as possible, and return each chunk's placement."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    # The document and attention limits are the maximums for 2,048 tokens, so they guide packing but add no sequences.
    capacity = Resources(tokens=2_048, documents=2_048, attention=2_048**2)
    chunks = tokenize_into_chunks(
        read_table(spark, data_dir, "documents"),
        tokenizer_file,
        max_tokens=2_048,
        end_id=0,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigrams and trigrams per language, among those occurring at least ten times."""
    docs = read_table(spark, data_dir, "documents")
    collocations = mine_collocations(
        docs, max_words=3, min_count=10, covered_percent=50, limit=2_000
    )
    column_mapping = {
        "language": "lang",
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return collocations.withColumnsRenamed(column_mapping).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
