"""Readers for the text tables in a data directory, each stored as `<name>.parquet` with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from paysift.session import estimate_size_bytes, get_conf_bytes

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame across all cores only if it is too small for one input split per core."""
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * get_conf_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    return df.repartition(num_cores) if is_small else df
