"""Queries that run each corpus operator on a data directory with production settings.

The datasets are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from ledgerlake.llm.decontamination import find_contamination
from ledgerlake.llm.exact_dedup import find_exact_duplicate_groups
from ledgerlake.llm.language_id import identify_languages, train_language_model
from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.mixing import MixRules, assign_cyclic_weights, plan_mix
from ledgerlake.llm.rows import text_or_empty
from ledgerlake.llm.simhash import find_near_duplicate_groups
from ledgerlake.llm.substring_dedup import drop_repeated_passages
from ledgerlake.llm.toxicity import score_severity, train_severity_model
from ledgerlake.llm.warc import read_warc, write_warc
from ledgerlake.sources.datasets import dataset_path
from ledgerlake.staging import new_staging_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_RULES = MixRules(total_share=1.5, max_epochs=2)
# Hold out a quarter of the documents from language model training. Null ids are never held out.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def get_duckdb_sql(name: str) -> str:
    """Return the reference DuckDB SQL that defines the named query's expected result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, in which the largest id is kept."""
    return find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document severity: 0 (clean), 1 (toxic, high quality) or 2 (toxic, low quality)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade_expr = "toxic * IF(quality = 0, 2, 1) AS grade"
    grades = read_table(spark, data_dir, "labels").selectExpr("doc_id", grade_expr)
    return score_severity(docs, train_severity_model(docs, grades, n_grades=3)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_RULES)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages duplicated from earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).selectExpr(
        "doc_id",
        "n_removed > 0 AS has_repeats",
        "n_removed",
        "removed",
        "copied_from",
        "text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive in the staging directory and read the records back."""
    warc_dir = new_staging_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~expr(IS_HELD_OUT)))
    texts = docs.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "text")
    return identify_languages(texts, model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(item_ids::array<string>), ','), 256) AS items_sha256",
        "contaminated",
    )
