"""Input and output helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from segue.sources.tables import read_table
from segue.workspace import new_scratch_path


def read_corpus_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "playlists"), read_table(
        spark, data_dir, "query_playlists"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def union_with_role(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Union the corpus and query rows, adding a leading ``role`` column that identifies the source."""
    return corpus.selectExpr("'corpus' AS role", "*").unionByName(
        queries.selectExpr("'query' AS role", "*")
    )
