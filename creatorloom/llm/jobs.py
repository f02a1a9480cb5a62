"""Jobs that run the operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url, html). Jobs that train on labels or texts hold out some documents for evaluation,
selected by a checksum of their id.
"""

import hashlib
import logging
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.llm import (
    clustering,
    context_mixing,
    decontamination,
    embeddings,
    language,
    main_text,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    text_measures,
    toxicity,
    vector_codes,
)
from creatorloom.operators.staging import staged

log = logging.getLogger(__name__)

SURROGATE_KEY_ENV_VAR = "CREATORLOOM_SURROGATE_KEY"
TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int, fold: int = 0) -> Column:
    """Check whether ``doc_id`` is in ``fold``. A null id returns null and is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def get_surrogate_key() -> bytes:
    """Return the secret used to derive surrogates, or an insecure test-only default if unset."""
    if not os.environ.get(SURROGATE_KEY_ENV_VAR):
        log.warning(
            "%s is not set, so anyone can test guesses against surrogates",
            SURROGATE_KEY_ENV_VAR,
        )
    return (os.environ.get(SURROGATE_KEY_ENV_VAR) or "for trials only").encode()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(10)
    return context_mixing.score_texts(documents, learn_from=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id of its near-duplicate group."""
    return simhash.group_by_simhash(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, and hash the remaining text."""
    return repeats.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors linked by a cosine similarity of at least 0.9, and flag one per group to keep."""
    components = embeddings.group_by_embedding(
        read_table(spark, data_dir, "embeddings")
    )
    return components.withColumn("kept", F.expr("vec_id = component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report their positions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pii.replace_personal_data(documents, get_surrogate_key())
    return pseudonymised.withColumn("n_replaced", F.size("replaced").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = language.fit_languages(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark items, and hash the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_benchmark_passages(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return packing.pack_pieces(
        token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces with a token id checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_into_pieces(documents, tokenizer_file)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and count its toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, fold=2)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector in 16 bytes, and report the quantization error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.fit_codebooks(vectors)
    encoded = staged(vector_codes.encode_vectors(vectors, codebooks).drop("embedding"))
    return vector_codes.with_group_errors(encoded, "label", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(_digest(codebooks.entries)).alias("codebooks_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep, using a weighted vote of the quality rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_metrics = staged(text_measures.add_text_metrics(documents).drop("text"))
    return quality.score_quality(
        text_metrics, quality.fit_quality(text_metrics)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, and report per-cluster and total inertia."""
    clusters = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dimensions=64
    )
    inertias = clustering.cluster_inertias(clusters)

    def lookup_by_cluster(values: list) -> Column:
        return F.get(
            F.lit([str(value) for value in values]).cast("array<string>"), "cluster"
        )

    return clusters.assignments.select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster([_digest(centroid) for centroid in clusters.centroids]).alias(
            "centroid_sha256"
        ),
    )


def _digest(integers: np.ndarray) -> str:
    return hashlib.sha256(
        ",".join(map(str, integers.ravel().tolist())).encode()
    ).hexdigest()


JOBS = (
    page_texts,
    document_languages,
    document_quality,
    simhash_components,
    embedding_components,
    embedding_clusters,
    compressed_embeddings,
    repeated_passages,
    benchmark_contamination,
    pseudonymised_texts,
    toxicity_scores,
    language_model_scores,
    packed_pieces,
)
