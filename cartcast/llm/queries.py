"""Queries that run each operator on a corpus folder or a DataFrame, hashing long output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_csv,
    transform,
)

from cartcast.llm import (
    bpe,
    chat,
    exact_dedup,
    language,
    packing,
    pii,
    quality,
    simhash,
    substrings,
)
from cartcast.llm.lexical_search import search_documents
from cartcast.llm.periodic_runs import most_repeated_run, find_periodic_runs
from cartcast.llm.pii_patterns import PATTERN_KINDS
from cartcast.llm.tables import read_corpus_table
from cartcast.llm.token_files import read_token_files, write_token_files
from cartcast.llm.tokens import tokenizer_path
from cartcast.llm.vector_search import build_vector_index, search_vectors
from cartcast.sources.folders import scratch_folder

TOKENIZER = "word_bpe_49k.json"
LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
FILE_END_ID = 2
QUERY_VECTOR_INTERVAL = 100

# DuckDB SQL equivalents of three of the queries. They expect views named after the corpus tables.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS whole
    FROM placed
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (line)
GROUP BY line, doc_id
"""
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS line, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, 0, item_id, text FROM benchmark
), counted AS MATERIALIZED (
    SELECT is_item, line, id, term, count(*) AS tf
    FROM (
        SELECT is_item, line, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT line, id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY line) AS length,
           count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(DISTINCT line) FROM counted WHERE NOT is_item) AS documents,
           sum(tf) OVER () AS total_terms
    FROM counted
    WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id, sum(
               item.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf
                  // (1000 * p.tf + 8 * (25 + 75 * length * documents // total_terms)))
           )::BIGINT AS score
    FROM counted item JOIN postings p USING (term)
    WHERE is_item
    GROUP BY item.id, p.line, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality model on ``labels`` and return each document's statistics and filter result."""
    docs = read_corpus_table(spark, folder)
    model = quality.fit_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    return quality.score_quality(docs, model)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, folder))


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern counts and digest, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, folder)
    return pii.find_personal_data(docs, pii.fit_pii_model(docs)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Return digests of each conversation after decoding it from its token ids and loss mask."""
    tokenizer = tokenizer_path(LOSSLESS_TOKENIZER)
    turns = chat.format_conversations(conversations, tokenizer)
    return chat.compute_conversation_digests(chat.decode_turns(turns, tokenizer))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position."""
    docs = read_corpus_table(spark, folder)
    return packing.pack_documents(
        docs, tokenizer_path(TOKENIZER), PACKING_END_ID, with_ids=False
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip_documents(
        read_corpus_table(spark, folder), tokenizer_path(TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and text digest."""
    cleaned = substrings.remove_repeated_spans(read_corpus_table(spark, folder))
    return cleaned.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and return each document's location and checksum."""
    output_folder = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, folder)
    write_token_files(docs, output_folder, tokenizer_path(TOKENIZER), FILE_END_ID)
    return (
        read_token_files(spark, output_folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash.find_near_duplicates(read_corpus_table(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_VECTOR_INTERVAL == 0)
    return search_vectors(build_vector_index(embeddings), query_vectors)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text digests."""
    lines = transform("runs", lambda run: concat(to_csv(run), lit("\n")))
    exponent = call_function("div", 1000 * col("top.length"), col("top.period"))
    return (
        find_periodic_runs(docs)
        .withColumn("top", most_repeated_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            exponent.alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    items = read_corpus_table(spark, folder, "benchmark")
    return search_documents(read_corpus_table(spark, folder), items)
