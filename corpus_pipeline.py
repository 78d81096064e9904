"""Pipeline that turns raw documents into a mixed and tokenized training corpus.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves the input columns. Empty input produces empty output at every stage. Texts are
never truncated, and extra columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from nightrate import __version__
from nightrate.llm import jobs
from nightrate.llm.corpus import read_corpus
from nightrate.llm.jaccard_join import drop_near_duplicates
from nightrate.llm.language_id import fit_language_model, identify_languages
from nightrate.llm.mixing import get_sampled_documents
from nightrate.llm.secret_scan import SecretScanner, redact_secrets
from nightrate.llm.tokenization import PieceCodec, encode_documents
from nightrate.sources.inputs import compute_table_signature
from nightrate.sources.tables import compute_tag
from nightrate.sources.workspace import Workspace

# A text split evenly between two languages scores about 0.5, so it passes this threshold.
MIN_LANGUAGE_SCORE = 0.4
NEAR_DUPLICATE_PERCENT = 80

# Executor heaps reach their maximum size by the last stage, leaving little memory for Python.
ENCODING_BLOCK_BYTES = 384 << 10


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to rows confidently classified as a language learned from the labelled rows.

    Drops null texts, texts with no letters and texts in an unseen script. Rows with a null
    ``lang`` are scored like any other. If there are no labelled rows to train on, every text
    containing a letter is kept. Retained rows are unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    other_cols = struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    scored_df = identify_languages(
        docs.select("text", other_cols.alias("row")), model, ["text", "row"]
    )
    filtered_df = scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        "text", "row.*"
    )
    return filtered_df.select(*(f"`{name}`" for name in docs.columns))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping the lowest id per group.

    Null ids sort last. Texts that are null or have no words never count as duplicates.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars``, which is null for a null text."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that word counts match the source weights.

    Rows are returned in schedule order, so any contiguous range approximates those weights.
    A null source ranks last for weighting. Texts that are null or have no words are never sampled.
    """
    return get_sampled_documents(docs, jobs.weighted_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into ``doc_id``, ``lang``, ``source``, ``token_ids``, checks and ``n_tokens``.

    A null or empty text has no token ids. Other columns are dropped and row order is preserved.
    """
    codec = PieceCodec.load(spark)
    passthrough_cols = ["doc_id", "lang", "source"]
    encoded_df = encode_documents(
        docs, codec, passthrough_cols, block_bytes=ENCODING_BLOCK_BYTES
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each as the Parquet table ``corpus/<stage>``.

    A stage already saved in ``output_dir`` is skipped unless the input files, the library version
    or a setting of that stage or an earlier one has changed. Without ``output_dir``, tables are
    written to a new directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    settings = {
        "language_id": MIN_LANGUAGE_SCORE,
        "near_duplicates": NEAR_DUPLICATE_PERCENT,
        "secret_scan": SecretScanner(),
        "source_mix": jobs.SOURCE_WEIGHTS,
        "sentencepiece": PieceCodec.load(spark).digest,
    }
    tag = compute_tag(compute_table_signature(spark, sf_dir, "documents"), __version__)
    for name, stage in STAGES:
        table = workspace.table(f"corpus/{name}")
        tag = compute_tag(tag, settings[name])
        is_up_to_date = table.versions.latest_tag() == tag
        docs = (
            table.read()
            if is_up_to_date
            else table.replace(stage(spark, docs, sf_dir), tag)
        )
    return docs
