"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <tables directory> <output directory>

Each stage takes the session, the output of the previous stage, and the tables directory. All but the last preserve
the input schema. The first stage filters out null texts, but every stage handles them, as well as empty tables,
duplicate rows, null ids and extra columns of any name.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, language, line_templates, queries, simhash
from footfall.session import (
    build_session,
    new_scratch_path,
    spread,
    materialize_and_reset_stats,
)

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose compression-based language identification is ambiguous.

    Raises ``ValueError`` if there are texts but no ``lang`` labels to train on, as every document would be dropped.
    """
    model = queries.train_language_model(spark, sf_dir)
    if (
        not model.dictionaries
        and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language can be identified, because no training document has both text and lang"
        )
    wrapped_df = spread(docs).select("text", F.struct("*").alias("row"))
    return language.identify(wrapped_df, model).filter("NOT rejected").select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars`` if it is numeric, and drop boilerplate-only documents.

    Lines shared by versions of the same document are preserved; the next stage deduplicates those versions.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("dropped_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if (length_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint", "double"):
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(length_type)
        )
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(spread(docs), shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either before or after boilerplate removal.

    Items under eight words are not matched. They are written to the shared directory, and a warning logs the path.
    """
    items_df, short_df = decontamination.split_by_min_words(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    if short_count := short_df.count():
        short_df.write.parquet(
            report_path := new_scratch_path(spark, "short-benchmark-items")
        )
        log.warning(
            "%d benchmark items are too short to drop documents for; see %s",
            short_count,
            report_path,
        )
    return decontamination.drop_contaminated_with_originals(
        docs, queries.read_table(spark, sf_dir, "documents"), items_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return queries.build_packing_manifest(spread(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_reset_stats(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
