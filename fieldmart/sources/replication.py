"""Snapshotting operational database tables into the warehouse.

``full_refresh`` replaces the target with every source row (deleted source rows
disappear); ``append_new_rows`` adds only the rows that a growing source gained since the
last run.  Sources are DataFrames, so the same jobs work for a JDBC table (see
``jdbc_source``) or any other Spark source standing in for one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.sources.tables import TableStore

# Table properties that record how far a growing source was copied, and into which version.
MARK = "copied_until"
MARK_VERSION = "copied_until.version"


def target_name(schema: str, table: str) -> str:
    """Warehouse name of a replicated table: source schema and table joined by '_'."""
    return f"{schema}_{table}"


def range_predicates(key: str, low: int, high: int, parts: int) -> list[str]:
    """``parts`` SQL predicates splitting ``key`` in [low, high] into even ranges.

    The first and last ranges are open-ended so rows outside the bounds (and NULL keys,
    in the first) are still read exactly once.
    """
    parts = max(1, int(parts))
    if high < low or parts == 1:
        return ["1 = 1"]
    step = max(1, (high - low + 1) // parts)
    cuts = [low + i * step for i in range(1, parts)]
    cuts = sorted({c for c in cuts if low < c <= high})
    preds = [f"{key} < {cuts[0]} OR {key} IS NULL"] if cuts else []
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{key} >= {a} AND {key} < {b}")
    preds.append(f"{key} >= {cuts[-1]}" if cuts else "1 = 1")
    return preds


def balanced_cuts(source: DataFrame, key: str, parts: int) -> list[int]:
    """Upper limits, ascending, that split ``source`` into at most ``parts`` ranges of like size.

    They follow the distribution of the keys, so clustered keys don't overload a range: none holds
    more than twice its share plus the rows of one key.  The last range has no upper limit.
    """
    # Each limit's rank is off by at most a hundredth of a range.
    shares = [part / parts for part in range(1, parts)]
    found = source.agg(F.percentile_approx(key, shares or [1.0], 100 * parts)).first()[0]
    return sorted(set(found or [])) if shares else []


def cut_predicates(key: str, cuts: list[int]) -> list[str]:
    """One SQL predicate for each range between ``cuts``; NULL keys are in the first."""
    if not cuts:
        return ["1 = 1"]
    between = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} <= {cuts[0]} OR {key} IS NULL", *between, f"{key} > {cuts[-1]}"]


def read_in_ranges(source: DataFrame, predicates: list[str]) -> DataFrame:
    """``source`` read as one filtered scan per range, side by side.

    Each filter is pushed down to the source, which skips what lies outside the range.
    """
    return reduce(DataFrame.unionAll, [source.where(predicate) for predicate in predicates])


def delivered_ranges(snapshot: DataFrame, key: str, cuts: list[int]) -> DataFrame:
    """What each range delivered: ``range_number``, ``lower_key``, ``upper_key`` and ``num_rows``.

    Ranges without rows are left out and the others numbered by ascending key.
    """
    place = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < F.col(key)))
    ranges = snapshot.groupBy(F.greatest(place, F.lit(0)).alias("place")).agg(
        F.min(key).alias("lower_key"), F.max(key).alias("upper_key"), F.count("*").alias("num_rows")
    )
    return ranges.select(
        F.row_number().over(Window.orderBy("place")).alias("range_number"),
        "lower_key",
        "upper_key",
        "num_rows",
    )


def jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str],
    parts: int = 16,
    session_init: str | None = None,
) -> DataFrame:
    """A JDBC table read in parallel ranges of ``key`` (one Spark partition per range).

    The key bounds come from one ``min``/``max`` query pushed to the database.  Separate
    range reads are separate transactions; for one consistent reading pass a
    ``session_init`` statement that joins an exported snapshot (for example
    ``SET TRANSACTION SNAPSHOT '...'`` on PostgreSQL), or use ``parts=1``.
    Credentials come from ``properties``.
    """
    props = dict(properties)
    if session_init:
        props["sessionInitStatement"] = session_init
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        preds = ["1 = 1"]
    else:
        preds = range_predicates(key, int(bounds["lo"]), int(bounds["hi"]), parts)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def full_refresh(
    store: TableStore, source: DataFrame, target: str, source_name: str, cuts: tuple[str, list[int]] | None = None
) -> DataFrame:
    """Replace ``target`` with a snapshot of every source row; old snapshot kept on failure.

    With ``cuts``, a key and its range limits, the source is read in parallel ranges.
    """
    origin = {"source": source_name, "mode": "full-refresh"}
    if cuts is not None:
        source = read_in_ranges(source, cut_predicates(*cuts))
    return store.version(store.replace(target, source, origin=origin))


def copied_until(store: TableStore, target: str) -> str | None:
    """The arrival up to which ``target`` is known to be complete, if it was recorded.

    The record names the table version it was made for, so it lapses when another job
    replaces the table.
    """
    properties = {r.key: r.value for r in store.properties(target).collect()}
    if properties.get(MARK_VERSION) != store.location(target):
        return None
    return properties.get(MARK)


def append_new_rows(
    store: TableStore, source: DataFrame, target: str, arrival: str, source_name: str
) -> DataFrame:
    """Append every row of a growing source that ``target`` lacks, each as often as it lacks it.

    ``arrival`` is the column that says since when a row is in the source.  Only rows that
    arrived at the recorded mark or later, or at no known time, are read and compared; late
    events and further deliveries are among them, whatever their keys.  The mark is recorded
    after the rows are committed.  A run that stopped midway, even within its commit, is made
    good by the next: what it did write is found in the target and not copied again.
    """
    spark = store.spark
    if not store.exists(target):
        store.replace(target, source, origin={"source": source_name, "mode": "incremental"})
        mark = None
    else:
        mark = copied_until(store, target)
        spark.sql(f"REFRESH TABLE {store.qualified(target)}")
        copied = store.table(target)
        missing = _arrived_since(source.select(copied.columns), arrival, mark).exceptAll(
            _arrived_since(copied, arrival, mark)
        )
        store.append(target, missing)
    newest = _arrived_since(store.table(target), arrival, mark).agg(
        F.max(arrival).cast("string").alias("newest")
    )
    newest = newest.first()["newest"]
    if newest is not None:
        store.set_properties(target, {MARK: newest, MARK_VERSION: store.location(target)})
    return store.table(target)


def _arrived_since(rows: DataFrame, arrival: str, mark: str | None) -> DataFrame:
    if mark is None:
        return rows
    since = F.lit(mark).cast(rows.schema[arrival].dataType)
    return rows.where(F.col(arrival).isNull() | (F.col(arrival) >= since))
