"""Fault-injection drill for the data quality rules: export records with defects, load them and trace the outcomes."""

import re
import zlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_set, count, get_json_object, lit

from pawledger.functions.values import join_sorted
from pawledger.operators.columns import union_by_name
from pawledger.operators.faults import inject_defects
from pawledger.plans.audit import audited
from pawledger.plans.bronze.archive import read_archive, stream_archive
from pawledger.plans.export.delivery import (
    EXPORT_DEFECTS,
    FAULT_RATE,
    FAULT_SEED,
    ROW_KEY,
    deliver,
)
from pawledger.plans.silver.model import INVOICES, VISITS
from pawledger.plans.silver.quarantine import quarantine_table
from pawledger.plans.silver.store import SilverStore
from pawledger.sources.config import Source
from pawledger.sources.dialects import COLUMN_MAPS
from pawledger.storage import Lakehouse, files
from pawledger.streaming.bronze import refresh_bronze
from pawledger.streaming.silver import refresh_silver


def run_drill(
    lakehouse: Lakehouse,
    root: str,
    df: DataFrame | None,
    export_date: date,
    rate: float = FAULT_RATE,
    seed: int = FAULT_SEED,
) -> None:
    """Export ``df`` under ``root`` with injected defects and duplicates, then load bronze and silver in order.

    If ``df`` is None, the export is skipped and the existing files are loaded. Each stage records its outcome
    in the audit log, and a failure stops the remaining stages.
    """
    if df is not None:
        with audited(lakehouse, "export"):
            deliver(
                df, root, export_date, defect_rate=rate, duplicate_rate=rate, seed=seed
            )
    source_systems = [
        folder.rpartition("/")[2]
        for folder in files.glob_paths(lakehouse.spark, root, "raw/*")
    ]
    refresh_bronze(
        lakehouse,
        [
            _build_source(root, source_system)
            for source_system in source_systems or COLUMN_MAPS
        ],
    )
    refresh_silver(lakehouse, stream_archive(lakehouse))


def _build_source(root: str, source_system: str) -> Source:
    name = (
        source_system
        if re.fullmatch(r"[a-z]\w*", source_system, re.ASCII)
        else f"source_{zlib.crc32(source_system.encode())}"
    )
    return Source(
        name,
        f"{root}/raw/{source_system}",
        True,
        COLUMN_MAPS.get(source_system, {}),
        multiline=True,
        source_system=source_system,
    )


def get_drill_outcomes(
    lakehouse: Lakehouse,
    df: DataFrame,
    rate: float = FAULT_RATE,
    seed: int = FAULT_SEED,
) -> DataFrame:
    """Return each exported row's injected defects and load outcome. Assumes one row per visit."""
    store = SilverStore(lakehouse)
    flag_columns = [defect.flag for defect in EXPORT_DEFECTS]
    rejected_visit_id = get_json_object("raw_data", "$.visit_id").alias("visit_id")
    stage_dfs = [
        inject_defects(df, ROW_KEY, EXPORT_DEFECTS, rate, seed).select(
            *ROW_KEY, *flag_columns
        ),
        read_archive(lakehouse).select(*ROW_KEY, lit(True).alias("archived")),
        quarantine_table(lakehouse)
        .read()
        .select("source_system", rejected_visit_id, "rejected_from_table"),
        store.read(VISITS).withColumn("loaded", lit(True)),
        store.read(INVOICES, "visit_id", "invoice_amount"),
    ]
    outcomes = (
        union_by_name(stage_dfs)
        .groupBy(ROW_KEY)
        .agg(
            *(bool_or(flag).alias(flag) for flag in flag_columns),
            count("archived").cast("int").alias("times_archived"),
            join_sorted(collect_set("rejected_from_table")).alias("rejected_from"),
            (count("loaded") > 0).alias("visit_loaded"),
            F.max("invoice_amount").alias("loaded_amount"),
        )
    )
    return outcomes.dropna(subset=flag_columns)
