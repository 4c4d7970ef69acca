"""Reports on the movement of goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlane.reports import freight
from costlane.sources.tables import TableFolder


def lane_freight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct cost per kilogram for each lane (warehouse pair) and month."""
    return freight.lane_rates(TableFolder(spark, data_dir))


def goods_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end count and value of goods by warehouse and status."""
    return freight.month_end_positions(TableFolder(spark, data_dir))


def transfer_basis_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transfer to the root of its chain and compute the cumulative direct cost."""
    return freight.basis_chains(TableFolder(spark, data_dir))


def cost_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of transfers that share goods or invoices, so each can be audited independently."""
    return freight.sharing_groups(TableFolder(spark, data_dir))


def approx_warehouse_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct goods and clients that pass through each warehouse."""
    return freight.warehouse_reach(TableFolder(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients whose goods make up a large share of all transfer lines."""
    return freight.find_heavy_hitter_clients(TableFolder(spark, data_dir))
