"""Incremental daily city mart that stores only each snapshot's inserts, updates and deletes."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from chargeatlas.history.changes import version_history
from chargeatlas.models.marts import CITY_MEASURES, measures
from chargeatlas.storage.files import Folder
from chargeatlas.storage.scratch import materialized
from chargeatlas.storage.warehouse import ANALYTICS, CURATED, Warehouse

DAILY_CITIES = (ANALYTICS, "daily_cities")
CITY_CHANGES = (CURATED, "city_changes")

_KEY = ("state", "city")
_CHANGE_COLUMNS = (
    *[f"{name} string" for name in _KEY],
    *[f"{name} bigint" for name in CITY_MEASURES],
    "action string",
    "snapshot_micros bigint",
)


def city_changes(stored: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the diff from ``stored`` to ``cities`` as insert, update and delete rows."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            struct(*_KEY).alias("key"), struct(*CITY_MEASURES).alias(alias)
        )

    action_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        pack_measures(stored, "old")
        .join(pack_measures(cities, "new"), "key", "full")
        .filter("NOT old <=> new")
        .selectExpr("key.*", "new.*", f"{action_sql} AS action")
    )


def _aggregate_snapshot_measures(staged_df: DataFrame) -> DataFrame:
    """Aggregate city measures per ``snapshot``, with ``until`` set one microsecond later."""
    return (
        staged_df.groupBy(unix_micros("snapshot_at").alias("snapshot"), *_KEY)
        .agg(*measures(*CITY_MEASURES))
        .withColumn("until", col("snapshot") + 1)
    )


def _aggregate_running_measures(versions_df: DataFrame) -> DataFrame:
    """Compute each city's running totals at every ``snapshot`` in which its stations change.

    All measures are additive, so a station version is added at ``valid_from`` and subtracted at
    ``valid_to``. ``until`` is the time of the city's next change, or null for current totals.
    """
    # Use a decimal sign so that overflow occurs only if the total itself is too large.
    signed_events_sql = "stack(2, unix_micros(valid_from), 1BD, unix_micros(valid_to), -1BD) AS (snapshot, sign)"
    city_window = Window.partitionBy(*_KEY).orderBy("snapshot")
    running_totals = [
        F.sum(col("sign") * col(name)).over(city_window).cast("bigint").alias(name)
        for name in CITY_MEASURES
    ]
    return (
        versions_df.selectExpr("*", signed_events_sql)
        .filter("snapshot IS NOT NULL")
        .groupBy("snapshot", "sign", *_KEY)
        .agg(*measures(*CITY_MEASURES))
        .select(
            "snapshot",
            *_KEY,
            *running_totals,
            lead("snapshot").over(city_window).alias("until"),
        )
        .filter("total_stations > 0 AND NOT until <=> snapshot")
    )


class CityMart:
    """A change log partitioned by snapshot, with a view of the latest row for each city.

    Cities with unchanged measures are not rewritten.
    """

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(", ".join(_CHANGE_COLUMNS))
        self._warehouse = warehouse
        self._changes = warehouse.partitioned_table(
            *CITY_CHANGES, schema, "snapshot_micros"
        )
        self._applied = Folder(
            warehouse.spark, f"{warehouse.root}/progress/{DAILY_CITIES[1]}"
        )
        self._changes.create()
        warehouse.publish_view(*DAILY_CITIES, self._mart_after("true"))

    def read(self) -> DataFrame:
        """Return one row per city as of the last applied snapshot, with ``last_changed_at``."""
        return self._warehouse.read(*DAILY_CITIES)

    def advance(
        self,
        staged_df: DataFrame,
        corrected_micros: int | None = None,
        calendar: DataFrame | None = None,
    ) -> int:
        """Apply staged snapshots in order, resuming from the last run. Return how many were new.

        The last applied snapshot is reprocessed to pick up late-arriving records. If an earlier
        one was corrected or arrived late, pass it as ``corrected_micros``; ``staged_df`` must then
        contain every snapshot from that one on. All pending snapshots are aggregated in a single
        pass before the first merge.

        If ``calendar`` is provided, a station is aggregated only when it changes. Pass it when the
        input is already partitioned by station, such as the output of ``stage_snapshots``.
        """
        applied_snapshots = set(map(int, self._applied.names()))
        is_pending = lit(True)
        if applied_snapshots:
            start_micros = min({max(applied_snapshots), corrected_micros} - {None})
            is_pending = col("snapshot_at") >= timestamp_micros(lit(start_micros))
        if calendar is None:
            measures_df = _aggregate_snapshot_measures(staged_df.filter(is_pending))
        else:
            measures_df = _aggregate_running_measures(
                version_history(staged_df.filter(is_pending), calendar)
            )

        # Sort the files so that each merge can skip the row groups of other snapshots.
        with materialized(measures_df.sortWithinPartitions("snapshot")) as pending_df:
            if calendar is None:
                snapshots_df = pending_df.select("snapshot").distinct()
            else:
                snapshots_df = calendar.filter(is_pending).select(
                    unix_micros("snapshot_at")
                )
            snapshots = {micros for (micros,) in snapshots_df.collect()}
            self._merge_in_turn(pending_df, sorted(snapshots))
        return len(snapshots - applied_snapshots)

    def _merge_in_turn(self, measures_df: DataFrame, snapshots: list[int]) -> None:
        """Merge each snapshot's measures into the mart sequentially.

        Once past the changes stored by earlier runs, the mart equals the measures just applied.
        From then on, only rows whose validity starts or ends are compared, which avoids
        reshuffling the other cities.
        """
        (last_stored_micros,) = (
            self._changes.read().agg(F.max("snapshot_micros")).first()
        )
        valid_from = col("snapshot")
        valid_to = col("until")
        for previous_micros, snapshot_micros in pairwise([None, *snapshots]):
            if previous_micros is None or (
                last_stored_micros is not None and previous_micros < last_stored_micros
            ):
                before = self._warehouse.spark.sql(
                    self._mart_after(f"snapshot_micros < {snapshot_micros}")
                )
                cities = measures_df.filter(
                    (valid_from <= snapshot_micros)
                    & (valid_to.isNull() | (valid_to > snapshot_micros))
                )
            else:
                before = measures_df.filter(
                    (valid_to > previous_micros) & (valid_to <= snapshot_micros)
                )
                cities = measures_df.filter(valid_from == snapshot_micros)
            self._apply(before, cities, snapshot_micros)

    def _apply(
        self, before: DataFrame, cities: DataFrame, snapshot_micros: int
    ) -> None:
        """Overwrite the snapshot's partition with its changes and mark the snapshot as applied."""
        diff_df = city_changes(before, cities).withColumn(
            "snapshot_micros", lit(snapshot_micros)
        )
        with materialized(diff_df) as changes_df:
            if changes_df.isEmpty():
                self._changes.empty_partition(snapshot_micros)
            else:
                self._changes.replace_partitions(changes_df)
        self._applied.write_note(str(snapshot_micros))

    def _mart_after(self, condition: str) -> str:
        """Return SQL that reconstructs the mart from the changes matching ``condition``."""
        return f"""
            SELECT {", ".join((*_KEY, *CITY_MEASURES))},
                timestamp_micros(snapshot_micros) AS last_changed_at
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(_KEY)} ORDER BY snapshot_micros DESC
                ) AS age
                FROM {self._changes.name}
                WHERE {condition}
            )
            WHERE age = 1 AND action != 'delete'"""
