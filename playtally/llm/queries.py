"""Predefined queries that run each operator with its production settings on the tables at a given location."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.documents import WORD_PATTERN
from playtally.llm.jaccard import similarity_components
from playtally.llm.language import identify_languages, train_language_model
from playtally.llm.mixing import damped_weights, schedule_documents
from playtally.llm.neighbours import VectorIndex
from playtally.llm.packing import pack_documents, unpack_pieces
from playtally.llm.prefix_filter import Similarity
from playtally.llm.quality import assess_quality
from playtally.llm.secrets import BASE_RULES, SecretLedger
from playtally.llm.substrings import find_repeats
from playtally.llm.token_counts import count_tokens
from playtally.llm.warc import WarcArchive
from playtally.storage.scratch import scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
FOLDS, HELD_OUT_FOLD = 4, 2
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=90)
QUERY_ID_STEP = 100
BASE32_ALPHABET = ascii_uppercase + "234567"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet table at `<location>/<name>.parquet`."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _words_sql(text_expr: str) -> str:
    return f"""
    (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
     FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{WORD_PATTERN}') AS words FROM documents))
    """


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    repeats = find_repeats(read_table(spark, location, "documents"))
    return repeats.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_SUBSTRINGS_SQL = f"""
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS passage
    FROM {_words_sql("text")}),
ends AS (SELECT *, place >= 35 AND count(*) OVER (PARTITION BY passage) > 1 AS ends_repeat FROM windows),
judged AS (
    SELECT *, bool_or(ends_repeat) OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 34 PRECEDING) AS removed
    FROM ends)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten hex digits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups), digits + ascii_uppercase[:22], BASE32_ALPHABET
    )


def archived_pages(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive at `output`, read it back, and return record and payload metadata per page."""
    archive = WarcArchive(spark, output or scratch_folder(spark, "warc"))
    archive.write(read_table(spark, location, "pages"))
    return archive.read_pages().select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{BASE32_ALPHABET}'[
           (('0x' || substr(sha1(payload), digit // 8 * 10 + 1, 10))::BIGINT >> (35 - digit % 8 * 5)) % 32 + 1]
           FOR digit IN range(32)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS response FROM pages)
"""


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated on `labels`."""
    results = assess_quality(
        read_table(spark, location, "documents"), read_table(spark, location, "labels")
    )
    return results.drop("n_lines", "n_non_letters")


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with at least 90% three-word shingle similarity."""
    return similarity_components(
        read_table(spark, location, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS shingle
    FROM {_words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}
    QUALIFY place >= least(n_words, 3)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle) GROUP BY 1, 2
    HAVING 100 * count(*) >= 90 * (max(a.n_shingles + b.n_shingles) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def secret_findings(
    spark: SparkSession, location: str, ledger: str | None = None
) -> DataFrame:
    """Return secret counts and spans per document, reusing earlier scans if a `ledger` directory is given."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    scanned = SecretLedger(
        spark, ledger or scratch_folder(spark, "secret-ledger")
    ).scan(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, location, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's position in a training stream that downweights overrepresented sources."""
    docs = read_table(spark, location, "documents")
    return schedule_documents(docs, damped_weights(docs))


def piece_layout(sequences: DataFrame) -> DataFrame:
    """Return each piece's position in its document and sequence, with its `token_ids` and their checksum."""
    pieces = unpack_pieces(sequences)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of up to 2,048 tokens and return the piece layout."""
    docs = read_table(spark, location, "documents")
    return piece_layout(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    ).drop("token_ids")


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, location, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each vec_id that is a multiple of 100."""
    embeddings = read_table(spark, location, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )
