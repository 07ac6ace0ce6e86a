"""Queries that repair legacy CSV exports and infer their column types."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans import adoption, upgrade
from linkloom.queries.shared import create_temp_destination
from linkloom.sources.folder import DataFolder


def renamed_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports that were split by table renames and report each cell's source file."""
    return adoption.merge_renamed_exports(
        DataFolder(spark, data_dir).csv_files(), create_temp_destination(spark)
    )


def legacy_list_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the list literals in the film base's CSV exports to JSON."""
    folder = DataFolder(spark, data_dir)
    return upgrade.convert_list_literals_to_json(
        folder.csv_files(), folder.json_landing().last_run().catalog
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each CSV export column and count the cells for which the cast would be lossy."""
    return upgrade.infer_column_types(DataFolder(spark, data_dir).csv_files())
