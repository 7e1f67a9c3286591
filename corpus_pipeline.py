"""Build a training mix from raw documents using five ``ledgerlake.llm`` stages.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, regardless of their names. Every stage accepts nulls,
duplicate rows and empty input; see the underlying operator for how they are handled.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, struct, when

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.language_id import filter_by_language, train_language_model
from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerlake.llm.queries import (
    IS_HELD_OUT,
    MIX_RULES,
    SOURCE_WEIGHT_CYCLE,
    read_table,
)
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.session import build_session
from ledgerlake.staging import stage


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents where at least half the text is in one language learned from the labels.

    Texts that are null, empty or have no letters are dropped. If no row is labelled, all rows are
    dropped.
    """
    return filter_by_language(
        docs, train_language_model(docs.where(~expr(IS_HELD_OUT)))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated lines from the texts and recompute ``n_chars``. No rows are dropped."""
    # Pack the input columns into a struct so the operator can't overwrite them. The text is passed
    # as a separate column.
    input_struct = struct("*").withField("text", lit("")).alias("given")
    deduplicated = drop_repeated_lines(docs.select("doc_id", "text", input_struct))
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("given.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per group of near or exact duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents up to twice each to meet the source targets, adding ``copy_no``.

    Documents without words are excluded.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_RULES
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the training mix.

    Each stage's output is staged as Parquet in the shared directory and deleted once the next stage
    has consumed it.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_staged = None
    for _, transform in STAGES:
        staged = stage(transform(spark, docs, data_dir))
        if previous_staged:
            previous_staged.discard()
        docs, previous_staged = staged.rows, staged
    return docs


def main() -> None:
    """Build the training mix from a data directory and write it to a new Parquet directory."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
