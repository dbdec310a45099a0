"""Queries that run each corpus operator with production settings on the full Parquet tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from salesmill.llm.embedding_dedup import deduplicate_embeddings
from salesmill.llm.exact_dedup import ExactDeduplicator
from salesmill.llm.html_text import extract_main_text
from salesmill.llm.jaccard_join import jaccard_components
from salesmill.llm.language import fit_language_model
from salesmill.llm.line_dedup import remove_repeated_lines
from salesmill.llm.mixing import mix_sources
from salesmill.llm.packing import pack_documents
from salesmill.llm.passage_dedup import remove_repeated_passages
from salesmill.llm.token_files import read_token_files, write_token_files
from salesmill.llm.tokens import Vocabulary
from salesmill.sources.files import join_path
from salesmill.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def standard_vocabulary() -> Vocabulary:
    """Load the 49,408-token word tokenizer from ``$TOKENIZER_DIR``, with id 2 as the end-of-document token."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def with_ids_checksum(df: DataFrame, after: str) -> DataFrame:
    """Insert the CRC-32 checksum of ``ids`` as ``ids_crc32``, directly following the column named by ``after``."""
    insert_index = df.columns.index(after) + 1
    return df.select(
        *df.columns[:insert_index],
        crc32("ids").alias("ids_crc32"),
        *df.columns[insert_index:],
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files and read back each document's position, length and checksum."""
    path = join_path(create_scratch_folder(spark, "tokens"), "corpus")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, standard_vocabulary()
    )
    return with_ids_checksum(read_token_files(spark, path), after="n_tokens").drop(
        "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), standard_vocabulary()
    )
    return with_ids_checksum(chunks, after="length").drop("ids")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~_is_held_out())).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.93, per label."""
    return deduplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages found in earlier documents and return removal counts and a digest of the kept bytes."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with near-uniform source weights and at most four epochs, one row per sample."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, standard_vocabulary()).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    deduplicator = ExactDeduplicator(
        spark,
        join_path(data_dir, "documents.parquet"),
        create_scratch_folder(spark, "exact"),
    )
    decisions = deduplicator.ingest().decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their five-word shingles, with a threshold of 0.75."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_common >= 75 * (x.n_shingles + y.n_shingles - n_common)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other_id = a
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
