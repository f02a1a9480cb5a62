"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Intermediate results are materialised as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage. Every stage
handles empty input, nulls, duplicate rows and extra columns of any name, and processes very long
texts without truncation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.llm import decontamination, jobs, language, packing, pii, simhash
from creatorloom.llm.frames import unique_column_name
from creatorloom.operators.staging import staged

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or don't confidently match a corpus language.

    A language needs at least half of a text's score, regardless of length, so a two-way tie passes.
    The model is trained on the ``lang`` labels. If they are all null, the stage logs a warning and
    keeps every text that contains a letter.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        log.warning(
            "No document has both a language and a letter, so none is judged by language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_identified_languages(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Ties on id are broken by text hash. Null and empty texts count as duplicates of each other.
    Very long texts are fingerprinted in full.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is at least 5%.

    The threshold is inclusive. Null and empty texts are kept; very long ones are scanned in full.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for the modified texts.

    No rows are dropped. Null and empty texts are unchanged; very long ones are scanned in full.
    Entities whose surrogates collide are assigned distinct ones.
    """
    report_col = unique_column_name(docs, "_replaced")
    replaced_df = pii.replace_personal_data(
        docs, jobs.get_surrogate_key(), report_column=report_col
    )
    length = F.when(F.size(report_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return replaced_df.withColumn("n_chars", length).drop(report_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's token ids into training sequences.

    A null or empty text yields only the end token; a very long one is split into chunks, all of
    which are kept. Size ties between chunks or sequences don't affect packing efficiency.
    """
    return packing.pack_pieces(jobs.token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the packed chunks with their ids."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
