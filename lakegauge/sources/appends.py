"""Concurrency-safe appends to a partitioned folder of files."""

from pyspark.sql import Column, DataFrame, SparkSession

from lakegauge.sources.filesystem import Location


def append_files(
    df: DataFrame,
    root: str,
    partition_column: str,
    partition_expr: Column,
    format: str = "parquet",
) -> None:
    """Append ``df`` as new files in the ``partition_column=value`` folders under ``root``.

    Concurrent Spark appends to the same folder share temporary files and corrupt each other. To avoid this, each
    call writes to its own hidden staging folder, then moves the finished, uniquely named files into place.
    """
    spark = df.sparkSession
    with Location(spark, root).temporary_folder("_incoming") as staging_folder:
        staged_path = f"{staging_folder}/rows"
        df.withColumn(partition_column, partition_expr).write.format(
            format
        ).partitionBy(partition_column).save(staged_path)
        for folder in list_partition_folders(
            spark, staged_path, partition_column
        ).values():
            Location(spark, f"{staged_path}/{folder}").move_files_to(f"{root}/{folder}")


def list_partition_folders(
    spark: SparkSession, root: str, partition_column: str
) -> dict[str, str]:
    """Map each partition value to its ``partition_column=value`` folder name under ``root``."""
    folders = (
        folder
        for folder in Location(spark, root).names()
        if folder.startswith(f"{partition_column}=")
    )
    return {folder.partition("=")[2]: folder for folder in folders}
