"""Reader for directories of JSON export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dump_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``file_name`` and its full, possibly multiline, ``content``.

    Spark skips zero-byte files, so these are added from the input file listing with null content.
    """
    raw_df = spark.read.text(path, wholetext=True)
    contents_df = raw_df.selectExpr(
        f"{_file_name_expr('_metadata.file_path')} AS file_name", "value AS content"
    )
    all_files_df = _list_input_files(raw_df).selectExpr(
        f"{_file_name_expr('value')} AS file_name"
    )
    empty_files_df = all_files_df.join(
        contents_df.select("file_name"), "file_name", "left_anti"
    )
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True)


def _file_name_expr(uri_column: str) -> str:
    return f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B'))"


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame. The list is already in the JVM and is never copied to Python."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
