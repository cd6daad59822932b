"""Queries that run the operators with production settings, given a session and a folder of tables.

The folder contains `documents`, `benchmark`, `labels`, `embeddings` and `conversations`, each as
`<name>.parquet`. The tokenizer is loaded from `TOKENIZER_DIR`. The `*_SQL` constants are equivalent
DuckDB queries for the results that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    crc32,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from stationflow.llm.chat import format_chats
from stationflow.llm.corpus import WHITESPACE_PATTERN, limit_arrow_batch_size
from stationflow.llm.curriculum import SourceMix, compute_document_sizes, mix_sources
from stationflow.llm.decontamination import flag_contaminated
from stationflow.llm.encoding import tokenizer_file
from stationflow.llm.jaccard import find_near_duplicate_groups
from stationflow.llm.lines import remove_repeated_lines
from stationflow.llm.neighbours import build_index
from stationflow.llm.substrings import remove_repeated_passages
from stationflow.llm.token_counts import count_tokens
from stationflow.llm.token_store import write_token_store
from stationflow.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from stationflow.operators.partitions import assign_ordered_ids
from stationflow.session import create_scratch_dir

CONTEXT_TOKENS = 512
END_ID = 2

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

MIX_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

WITHOUT_REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 20 AS whole,
           string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word,
           whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
covered AS (
    SELECT doc_id, place, word,
           bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder` and limit the session's Arrow batch size for large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-word span with a benchmark item, allowing two mismatches."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def build_standard_mix(sizes: DataFrame) -> SourceMix:
    """Mix sources with time-averaged weights 1, 2, 3, 1, ... assigned in name order, nulls last.

    Training starts halfway between these weights and a uniform mix, and ends equally far from them
    in the opposite direction.
    """
    source_names = sizes.select(
        col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    ranked = assign_ordered_ids(source_names, source_names.columns, 0, "rank")
    weight = col("rank") % 3 + 1
    weight_delta = (weight - (ranked.agg(avg(weight)).first()[0] or 0.0)) / 2
    weights = array(weight - weight_delta, weight + weight_delta).alias("weights")
    return mix_sources(sizes, ranked.select("source", weights))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total sampled size and first step under `build_standard_mix`."""
    sizes = compute_document_sizes(read_table(spark, folder, "documents"))
    sources, schedule = build_standard_mix(sizes)
    document_usage = schedule.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("step").alias("first_step")
    )
    sources = sources.withColumnRenamed("source", "name")
    rows = sizes.join(sources, col("source").eqNullSafe(col("name")))
    sampled_size = zeroifnull("taken").alias("taken")
    return rows.join(document_usage, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", sampled_size, "first_step"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how much of it fits in a 512-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(), CONTEXT_TOKENS
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages; return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest other embeddings for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag scores of at least 0.7."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = toxicity_model(spark, folder).score(documents)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as training windows of at most 2,048 tokens."""
    return format_chats(read_table(spark, folder, "conversations"), tokenizer_file())


def token_shards(
    spark: SparkSession, folder: str, store_dir: str | None = None
) -> DataFrame:
    """Write all token ids in `doc_id` order, then read each document back through the index.

    If `store_dir` is omitted, the files are temporary and last until the application ends.
    """
    documents = read_table(spark, folder, "documents")
    store_dir = store_dir or f"{create_scratch_dir(spark)}/tokens"
    store = write_token_store(documents, store_dir, tokenizer_file(), END_ID)
    fetched = store.fetch(store.records(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
