"""Import, compare and publish versions of the manually maintained lookup tables."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder
from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.plans.monthly import FIGURE_KEY, draft_figures
from tillroll.quality.lookups import classify_lookup_rows
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import TAXONOMY
from tillroll.sources.lookups import (
    Lookups,
    parse_lookup_sheets,
    read_lookup_tables,
    read_sheet_lines,
)
from tillroll.sources.tables import table_path

IMPORTED_LOOKUPS = "imported_lookups"
ACTIVE_LOOKUPS = "active_lookups"

# Marker file added to a version's directory once all its tables are written.
_COMMIT_MARKER = "_finished.json"

# Half the smallest unit in which sales are stored. Smaller differences are rounding error.
_CHANGE_TOLERANCE = 0.0000005


def publish_lookups(lookups: Lookups, root: str) -> DataFrame:
    """Write the active rows, quarantine the invalid ones and return the status of every row.

    ``<root>/active_lookups`` is a valid lookup directory. ``<root>/rejected_lookup_rows`` lists
    the rows without a name and the aliases without a target. Each version needs its own ``root``
    so that a report can always be rerun with its original lookups: overwriting a committed version
    raises ``FileExistsError``. Partial output from an interrupted run is moved aside and rewritten.
    """
    classified = checkpointed(classify_lookup_rows(lookups))
    version_path = f"{root}/{ACTIVE_LOOKUPS}"
    tables = {
        f"{root}/rejected_lookup_rows": classified.filter(
            "status IN ('no_key', 'no_target')"
        )
    }
    for name, lookup in lookups._asdict().items():
        active = classified.filter(f"lookup = '{name}' AND status = 'active'")
        tables[table_path(version_path, name)] = lookup.join(active, "ordinal", "semi")
    _write_lookup_version(classified.sparkSession, version_path, tables)
    return classified


def import_sheets(spark: SparkSession, sheets: str | DataFrame, root: str) -> DataFrame:
    """Import spreadsheets as ordered lookups and return every row with its fields and status.

    ``sheets`` is a directory of CSV files or a table of their lines. ``<root>/imported_lookups``
    becomes a valid lookup directory. As in :func:`publish_lookups`, use one root per version.
    """
    lines = read_sheet_lines(spark, sheets) if isinstance(sheets, str) else sheets
    version_path = f"{root}/{IMPORTED_LOOKUPS}"
    # Parse all three sheets before writing, so a malformed sheet cannot leave a partial version.
    parsed = run_concurrently(
        spark, [partial(checkpointed, df) for df in parse_lookup_sheets(lines)]
    )
    paths = (table_path(version_path, name) for name in Lookups._fields)
    _write_lookup_version(spark, version_path, dict(zip(paths, parsed, strict=True)))

    stored = read_lookup_tables(spark, version_path)
    tagged = (
        df.selectExpr(f"'{name}' AS lookup", "*")
        for name, df in stored._asdict().items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return combined.join(classify_lookup_rows(stored), ["lookup", "ordinal"]).select(
        "lookup",
        "ordinal",
        "name",
        "new_name",
        *TAXONOMY,
        "region",
        "ownership",
        "status",
    )


def _write_lookup_version(
    spark: SparkSession, version_path: str, tables: Mapping[str, DataFrame]
) -> None:
    version_dir = Folder(spark, version_path)
    if version_dir.has(_COMMIT_MARKER):
        raise FileExistsError(
            f"{version_path} holds a finished edition; choose another folder"
        )
    for table_dir in (Folder(spark, path) for path in tables):
        if table_dir.exists():
            table_dir.move_to(f"{version_path}/_unfinished/{uuid.uuid4().hex}")
    run_concurrently(
        spark, [partial(df.write.parquet, path) for path, df in tables.items()]
    )
    version_dir.publish_json(_COMMIT_MARKER, {})


def compare_lookup_versions(
    sales: DataFrame, before: Lookups, after: Lookups
) -> DataFrame:
    """Return the report figures for ``sales`` that differ between two lookup versions.

    A figure is ``added`` or ``removed`` if only one version has it, even as 0 or null, and
    otherwise ``changed``. Unmatched names are treated as figures, not errors. Nothing is published.
    """
    draft_tasks = [
        partial(draft_figures, sales, version) for version in (before, after)
    ]
    old_df, new_df = run_concurrently(sales.sparkSession, draft_tasks)
    combined = old_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    agg_exprs = aliased_columns(
        change="CASE WHEN every(is_new) THEN 'added' WHEN NOT any(is_new) THEN 'removed' END",
        value_before="max(value) FILTER (WHERE NOT is_new)",
        value_after="max(value) FILTER (WHERE is_new)",
    )
    value_changed = f"""value_before IS DISTINCT FROM value_after
                  AND coalesce(abs(value_after - value_before) > {_CHANGE_TOLERANCE}, true)"""
    return (
        combined.groupBy(*FIGURE_KEY)
        .agg(*agg_exprs)
        .filter(f"change IS NOT NULL OR {value_changed}")
        .withColumns(column_exprs(change="coalesce(change, 'changed')"))
    )
