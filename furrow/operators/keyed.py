"""Keyed tables stored as cells: ``row_key, family, qualifier, value, version``.

A sparse wide-column table is kept as one row per cell version in an ordinary
columnar table, so every operation is a bulk DataFrame job: the current value
of a cell is an aggregate, an upsert is a union plus that aggregate, and a row
lookup groups one row's current cells into a map per family.

Cell winners are picked with ``max(struct(version, value))``, an aggregate with
map-side partial results, so a cell with very many versions sends one row per
task and is never held whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = CELL_KEY + ("value", "version")
# Column families of the person table.
PERSON_FAMILIES = ("personal_details", "prof_details")
# Defaults of the promotion edit: factor, old and new designation.
RAISE_FACTOR = "1.05"
FROM_TITLE, TO_TITLE = "Jr. Engineer", "Sr. Engineer"


def current_cells(cells: DataFrame) -> DataFrame:
    """The highest version of every cell; on a version tie the greatest value wins."""
    latest = F.max(F.struct(F.col("version"), F.col("value"))).alias("latest")
    return cells.groupBy(*CELL_KEY).agg(latest).select(
        *CELL_KEY, F.col("latest.value").alias("value"), F.col("latest.version").alias("version")
    )


def upsert_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply puts: insert new cells, replace older versions, keep every other cell.

    Idempotent, and independent of the order of the changes.
    """
    return current_cells(cells.select(*CELL_COLUMNS).unionByName(changes.select(*CELL_COLUMNS)))


def keyed_rows(cells: DataFrame, keys: DataFrame, families: Sequence[str] = PERSON_FAMILIES) -> DataFrame:
    """Look up rows by ``row_key``: one map of qualifier to current value per family.

    ``keys`` holds a ``row_key`` column; keys without cells give no row and a
    family without cells is null. Versions are first reduced to current cells on
    the full cell key, so a row with very many versions is spread over tasks; a
    small set of keys is broadcast and applied before that.
    """
    wanted = keys.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    cur = current_cells(cells).join(wanted, "row_key", "left_semi")
    per_family = cur.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    return per_family.groupBy("row_key").agg(
        *[F.first(F.when(F.col("family") == fam, F.col("cells")), ignorenulls=True).alias(fam) for fam in families]
    )


def row_history(cells: DataFrame, families: Sequence[str] = PERSON_FAMILIES) -> DataFrame:
    """``row_key, valid_from, valid_to`` and one map per family: every state of every row.

    A row changes at each version found among its cells. A cell's value holds from the change at
    which it was written up to the one that replaces it, so it is carried into exactly the states
    between the two, and no state is compared with any other. The last state has no ``valid_to``;
    a family without cells so far is null.
    """
    values = (
        cells.where(F.col("family").isin(*families))
        .groupBy(*CELL_KEY, "version")
        .agg(F.max("value").alias("value"))
    )
    of_row = Window.partitionBy("row_key").orderBy("version")
    of_cell = Window.partitionBy(*CELL_KEY).orderBy("version")
    changes = values.withColumn("change", F.dense_rank().over(of_row))
    last = changes.groupBy("row_key").agg(F.max("change").alias("last_change"))
    held = (
        changes.withColumn("replaced", F.lead("change").over(of_cell))
        .join(last, "row_key")
        .withColumn("state", F.explode(F.sequence("change", F.coalesce(F.col("replaced") - 1, F.col("last_change")))))
    )

    def family_map(family: str) -> Column:
        entries = F.collect_list(F.when(F.col("family") == family, F.struct("qualifier", "value")))
        return F.when(F.size(entries) > 0, F.map_from_entries(entries)).alias(family)

    # The newest cell of a state is the one whose version began it.
    states = held.groupBy("row_key", "state").agg(F.max("version").alias("valid_from"), *map(family_map, families))
    next_state = Window.partitionBy("row_key").orderBy("state")
    return states.select("row_key", "valid_from", F.lead("valid_from").over(next_state).alias("valid_to"), *families)


def get_cells(cells: DataFrame, keys: DataFrame, family: str | None = None,
              qualifier: str | None = None) -> DataFrame:
    """Current cells of the rows in ``keys``, optionally of one family and one qualifier.

    The family and qualifier filters apply before the current-cell aggregate,
    so they reach the scan.
    """
    wanted = keys.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    picked = cells
    if family is not None:
        picked = picked.where(F.col("family") == family)
    if qualifier is not None:
        picked = picked.where(F.col("qualifier") == qualifier)
    return current_cells(picked.join(wanted, "row_key", "left_semi"))


def raise_salary(
    cells: DataFrame,
    version: int,
    factor: str = RAISE_FACTOR,
    from_title: str = FROM_TITLE,
    to_title: str = TO_TITLE,
    family: str = "prof_details",
    title_qualifier: str = "Designation",
    salary_qualifier: str = "Salary",
) -> DataFrame:
    """Promote rows whose designation is ``from_title`` and scale their salary.

    Returns every current cell after the edit. A salary counts when it reads
    as a decimal number once commas are removed; it becomes ``value * factor``
    with two places, rounded half up. Changed cells take ``version``.

    The current cells are aggregated on the full cell key, so no row, however
    large, lands in one task. Target rows come from a second read that the
    designation filter prunes at the scan to designation cells only; they are
    joined back by ``row_key``, broadcast when few, and otherwise sort-merge
    joined with skewed keys split by adaptive execution.
    """
    cur = current_cells(cells)
    targets = (
        cur.where((F.col("family") == family) & (F.col("qualifier") == title_qualifier)
                  & (F.col("value") == from_title))
        .select(F.col("row_key").alias("target_key"))
        .distinct()
    )
    marked = cur.join(targets, cur["row_key"] == targets["target_key"], "left").withColumn(
        "is_target", F.col("target_key").isNotNull()
    )
    in_family = F.col("family") == family
    is_title = F.col("is_target") & in_family & (F.col("qualifier") == title_qualifier)
    amount = F.regexp_replace(F.col("value"), ",", "").try_cast("decimal(38,10)")
    scaled = F.round(amount * F.lit(factor).cast("decimal(10,4)"), 2).cast("decimal(38,2)").cast("string")
    is_salary = (
        F.col("is_target") & in_family & (F.col("qualifier") == salary_qualifier)
        & F.regexp_replace(F.col("value"), ",", "").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
        & amount.isNotNull()
    )
    return marked.select(
        *CELL_KEY,
        F.when(is_title, F.lit(to_title)).when(is_salary, scaled).otherwise(F.col("value")).alias("value"),
        F.when(is_title | is_salary, F.lit(version).cast("bigint")).otherwise(F.col("version")).alias("version"),
    )


def count_keyed_rows(cells: DataFrame) -> DataFrame:
    """One row ``n``: distinct row keys, not cells; 0 when empty."""
    return cells.select("row_key").distinct().agg(F.count(F.lit(1)).alias("n"))


def rows_to_cells(
    rows: DataFrame,
    key: str,
    mapping: Iterable[tuple[str, str, str]],
    version: int | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``rows`` into cells: ``mapping`` holds ``(column, family, qualifier)``.

    Null or empty values and keys give no cell. When a key repeats, the row
    last in ``order_by`` order wins each cell. ``version`` defaults to the
    load time in epoch milliseconds, shared by every cell of the load.
    """
    ver = F.lit(version).cast("bigint") if version is not None else F.unix_millis(F.current_timestamp())
    order = F.struct(*[F.col(c) for c in order_by]) if order_by else F.lit(0)
    stacked = rows.select(
        F.col(key).alias("row_key"),
        order.alias("_order"),
        F.explode(
            F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), F.col(c).alias("value"))
                      for c, fam, q in mapping])
        ).alias("cell"),
    ).select("row_key", "_order", "cell.*")
    kept = stacked.where(
        F.col("row_key").isNotNull() & (F.col("row_key") != "") & F.col("value").isNotNull() & (F.col("value") != "")
    )
    return (
        kept.groupBy(*CELL_KEY)
        .agg(F.max(F.struct("_order", "value")).alias("w"))
        .select(*CELL_KEY, F.col("w.value").alias("value"), ver.alias("version"))
    )
