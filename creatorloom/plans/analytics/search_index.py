"""An inverted index of the stored Instagram creators, with BM25 weights.

Each creator is one document, consisting of their bio and all their captions. Postings are bucketed
by term, so a search reads only the buckets for its query terms.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.functions.expressions import ColumnOrName
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged, staged_with, staging_scope
from creatorloom.sources import inputs
from creatorloom.sources.buckets import Keys
from creatorloom.sources.tables import INSTAGRAM_POSTS, INSTAGRAM_USERS, Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POSTINGS = Table(
    "search_index",
    "postings",
    "term string, user_id string, uses bigint, term_users bigint, weight double",
    key=("term", "user_id"),
    bucket_by=("term",),
)

# BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms(column: ColumnOrName) -> Column:
    """Tokenise text into lowercase runs of word characters, keeping duplicates."""
    return F.transform(
        F.regexp_extract_all(column, F.lit(f"[{text.WORD_CHARACTERS}]+"), 0), F.lower
    )


def build_weighted_postings(
    users: DataFrame, posts: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the ``POSTINGS`` rows and the counts of postings, users and users without terms."""
    texts = users.select("user_id", "bio").union(
        posts.select("user_id", "post_caption")
    )
    user_terms = texts.select("user_id", F.explode_outer(terms("bio")).alias("term"))
    user_terms = (
        user_terms.dropna().groupBy("user_id", "term").agg(F.count("*").alias("uses"))
    )
    term_frequencies, term_metrics = staged_with(
        skew_safe_join(user_terms, users.select("user_id"), ["user_id"]),
        postings=F.count("*"),
        uses=F.sum("uses"),
    )
    doc_lengths, doc_metrics = staged_with(
        term_frequencies.groupBy("user_id").agg(F.sum("uses").alias("length")),
        users=F.count("*"),
    )
    doc_frequencies = staged(
        term_frequencies.groupBy("term").agg(F.count("*").alias("term_users"))
    )
    num_docs = users.count()
    doc_freq = F.col("term_users")
    term_freq = F.col("uses")

    idf = F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.col("length") * (num_docs / (term_metrics["uses"] or 1))
    length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
    weight = idf * (SATURATION + 1) * term_freq / (term_freq + length_norm)
    postings = skew_safe_join(
        skew_safe_join(term_frequencies, doc_lengths, ["user_id"]),
        doc_frequencies,
        ["term"],
    )
    return postings.withColumn("weight", weight), {
        "postings": term_metrics["postings"],
        "users": num_docs,
        "users_without_terms": num_docs - doc_metrics["users"],
    }


@staging_scope()
def build_index(index: Warehouse, users: DataFrame, posts: DataFrame) -> dict[str, int]:
    """Overwrite the index and return its metrics, which are also stored as commit metadata."""
    postings, metrics = build_weighted_postings(users, posts)
    with index.transaction(POSTINGS.area) as transaction:
        transaction.replace(POSTINGS, postings, metrics["postings"])
        transaction.marks.update(metrics)
    log.info(
        "Indexed %(users)d users, of whom %(users_without_terms)d have no term", metrics
    )
    return metrics


def search(index: Warehouse, query: str, limit: int = 20) -> DataFrame:
    """Return the top users by descending BM25 score, summed over the distinct query terms."""
    query_terms = Keys(
        index.spark.range(0, 1, 1, 1).select(F.explode(terms(F.lit(query))))
    )
    return (
        index.snapshot(POSTINGS.area)
        .lookup(POSTINGS, query_terms)
        .groupBy("user_id")
        .agg(
            F.sum("weight").alias("score"),
            F.sort_array(F.collect_list("term")).alias("terms"),
        )
        .orderBy(F.desc("score"), "user_id")
        .limit(limit)
    )


def creator_search_index(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the stored Instagram creators by the terms in their bios and captions.

    If an Instagram table is missing from the warehouse, its seed export is read instead. The index
    is written to ``output_dir``, which defaults to the warehouse root.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.snapshot(INSTAGRAM_USERS.area)
    sources = (INSTAGRAM_USERS, inputs.STORED_USERS), (
        INSTAGRAM_POSTS,
        inputs.STORED_POSTS,
    )
    users, posts = (
        (
            snapshot.read(table)
            if snapshot.exists(table)
            else export.read_optional(spark, data_dir)
        )
        for table, export in sources
    )
    index = Warehouse(spark, output_dir or warehouse.root)
    build_index(index, users, posts)
    return index.read(POSTINGS)
