"""Taking any batch of pages into the ledger, at the cost of the batch and not of the tables.

Two tables are kept beside the ledger for that.

* ``VERSIONS`` indexes, by run day and key, the delivery that held on that day. A record changes
  exactly the days, from its own on, whose entry arrived before it. So a late page is compared with
  its own keys on those days, and no earlier day and no other key is replayed. The files are sorted
  by key, like those of the snapshots and changes, so a few keys are found without reading a day.
* ``COHORTS`` counts each day's keys by status and posting date. A key that moves takes one from a
  count and adds one to another, and all KPIs, the exact median too, follow from the counts.

The number of each day's new shortages is carried from batch to batch likewise; see ``NewCounts``.

Only the first pages of a day cost more: that day gets an entry and a snapshot row for every key,
copied from the run day before. Until they are written, entries travel as ranges of days, so a batch
that spans many days does not shuffle each key once for each of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    to_date,
    to_json,
    when,
    zeroifnull,
)

from rxledger.functions.dates import (
    array_literal,
    date_array_literal,
    is_in_dates,
    utc_literal,
)
from rxledger.functions.status import NEW, active_age_days, change_type
from rxledger.operators import kpis
from rxledger.operators.days import (
    repartition_by_day,
    arrange_ranges,
    create_days_df,
    expand_ranges,
)
from rxledger.operators.merge import upsert
from rxledger.operators.records import (
    deduplicate_daily,
    extract_page_records,
    record_hash,
    with_parsed_dates,
)
from rxledger.operators.snapshots import SNAPSHOT_VALUES, changes_since_baselines
from rxledger.parallel import in_parallel
from rxledger.plans.backfill import reconcile_with_stored_snapshots, with_ingested_at
from rxledger.plans.daily import Baseline, baseline_days, store_changes, store_snapshots
from rxledger.scratch import cached
from rxledger.sources.layout import KeyLookup
from rxledger.sources.store import TableStore
from rxledger.tables import (
    ARRIVAL_ORDER,
    CHANGES,
    CLEAN,
    FIELDS,
    KPIS,
    SNAPSHOTS,
    Table,
)

# The clean table that the first batch finds is indexed under a day before all runs.
_INITIAL_RUN_DATE = date.min

# The keys of more records are too many to broadcast, so looking them up would only add a shuffle.
_MAX_LOOKUP_RECORDS = 1_000_000

_ARRIVAL_COLUMNS = {"fetched_at": "timestamp_ntz", "page_id": "bigint", "pos": "int"}
_VERSION_COLUMNS = _ARRIVAL_COLUMNS | {
    name: CLEAN.columns[name] for name in (*SNAPSHOT_VALUES, *kpis.COHORT)
}
_VERSION_KEY_COLUMNS = {"run_date": "date", "shortage_key": "string"}
_VALIDITY_COLUMNS = {"shortage_key": "string", "valid_from": "date", "valid_to": "date"}
_COHORT_COLUMNS = {
    "status": "string",
    "initial_posting_date": "date",
    "loaded_on": "date",
}

VERSIONS = Table(
    "day_versions",
    _VERSION_KEY_COLUMNS | _VERSION_COLUMNS,
    key=tuple(_VERSION_KEY_COLUMNS),
    day="run_date",
    clustered_by=CLEAN.key,
)
COHORTS = Table(
    "day_cohorts",
    {"run_date": "date", "cohort": "string", **_COHORT_COLUMNS, "key_count": "bigint"},
    key=("run_date", "cohort"),
    day="run_date",
)
# Whole days of the index have unique keys by construction, and are spared the check.
_UNCHECKED_VERSIONS = replace(VERSIONS, key=())
_BATCH_RECORDS = Table(
    "batch_records", _VERSION_KEY_COLUMNS | _ARRIVAL_COLUMNS | FIELDS
)
_OUTCOME_COLUMNS = {
    "won": "boolean",
    "change_type": "string",
    "old": f"struct<{Table('', _VERSION_COLUMNS).ddl}>",
}
_BATCH_TRANSITIONS = Table(
    "batch_moves", _VALIDITY_COLUMNS | _VERSION_COLUMNS | FIELDS | _OUTCOME_COLUMNS
)


def initialize_index(store: TableStore, index: TableStore) -> datetime:
    """Start ``index`` from the store's clean table, and return the time of its last load."""
    entries = store.read(CLEAN).selectExpr(
        "*", "ingested_at AS fetched_at", f"DATE '{_INITIAL_RUN_DATE}' AS run_date"
    )
    entries = index.replace(_UNCHECKED_VERSIONS, entries).rows
    index.replace(COHORTS, _aggregate_changed_counts(_to_cohort_deltas(entries, 1)))
    return entries.agg(F.max("fetched_at")).first()[0] or datetime.min


def day_cohorts(index: TableStore, days: Sequence[date]) -> DataFrame:
    """The cohorts of run days, as ``kpis.daily_kpis`` takes them."""
    counts = index.read(COHORTS, days).filter("key_count > 0")
    loaded = "IF(loaded_on = run_date, key_count, 0) AS loaded_count"
    return counts.selectExpr("run_date AS kpi_date", *kpis.COHORT, "key_count", loaded)


def age_histogram(index: TableStore, days: Sequence[date]) -> DataFrame:
    """The active shortages of run days by their age, which is null without a past posting date."""
    age = active_age_days(col("kpi_date")).alias("age_days")
    counts = day_cohorts(index, days).groupBy("kpi_date", age)
    return counts.agg(kpis.standing_metrics(col("kpi_date"))[0]).filter(
        "active_shortages > 0"
    )


def clear_batch_retry_state(index: TableStore) -> None:
    """Let go of what a second attempt at the last batch would have needed."""
    for table in (VERSIONS, COHORTS, _BATCH_RECORDS, _BATCH_TRANSITIONS):
        index.release(table, __name__)
        index.expire(table)


@dataclass(frozen=True)
class NewChangeCounts:
    """The number of ``NEW`` changes of some days, as of one ``version`` of the change log.

    A failed batch or another job leaves the log at a later version. Then its rows are recounted.
    """

    version: int = 0
    by_day: Mapping[date, int] = field(default_factory=dict)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The counts as ``kpis.kpis_from_counts`` takes them."""
        counts = array_literal(map(str, self.by_day.values()), "bigint")
        count = map_from_arrays(date_array_literal(self.by_day), counts)[
            col("kpi_date")
        ]
        days = create_days_df(spark, list(self.by_day), "kpi_date")
        return days.withColumn("logged_new", count).filter("logged_new > 0")


class IncrementalBatch:
    """One batch. ``arrived`` has its run days and ``known`` the earlier ones, with last fetches.

    Until ``release_batch``, the index is read as the earlier batches left it and all writes can be
    repeated, so a batch that failed at any point is simply applied again.
    """

    def __init__(
        self,
        store: TableStore,
        index: TableStore,
        known: Mapping[date, datetime],
        arrived: Mapping[date, datetime],
        baseline: Baseline = "yesterday",
        new_fallback: bool = True,
    ):
        self._store = store
        self._index = index
        self._known = known
        self._before = {
            table.name: index.hold(table, __name__) for table in (VERSIONS, COHORTS)
        }
        self.runs = {
            **known,
            **{day: max(at, known.get(day, at)) for day, at in arrived.items()},
        }
        self._days = sorted(day for day in self.runs if day >= min(arrived))
        self._opened = [day for day in self._days if day not in known]
        self._amended = [day for day in self._days if day in known]
        self._baselines = baseline_days(store, self._days, baseline)
        self._compared_whole = [
            day for day in self._days if {day, self._baselines[day]} & {*self._opened}
        ]
        self._new_fallback = new_fallback

    def apply(
        self,
        pages: DataFrame,
        indexed_at: datetime,
        run_time: datetime,
        new_counts: NewChangeCounts,
    ) -> NewChangeCounts:
        """Update the index, the four derived tables and the ``new_counts`` of the batch before.

        ``indexed_at`` is from ``index_clean``.
        """
        if new_counts.version != self._store.version(CHANGES):
            new_counts = NewChangeCounts()
        records = self._index.replace(
            _BATCH_RECORDS,
            with_parsed_dates(deduplicate_daily(extract_page_records(pages))),
        ).rows
        timeline = self._index.replace(_BATCH_TRANSITIONS, self._timeline(records)).rows
        moves = timeline.filter("won")

        def snapshots_and_changes() -> NewChangeCounts:
            if not self._amended:
                self._extend_history(timeline, run_time)
                return self._count_new(None, new_counts)
            self._open_days(timeline)
            self._amend_days(moves)
            with cached(
                _filter_changed(moves).select("shortage_key").distinct()
            ) as changed:
                # Once they are counted, Spark knows whether the keys are few enough to broadcast.
                changed.count()
                keys = KeyLookup(changed)
                self._log_changes(keys, run_time)
                return self._count_new(keys, new_counts)

        steps = [
            snapshots_and_changes,
            partial(self._count, expand_ranges(moves, self._days, "run_date")),
            partial(self._load, moves, indexed_at),
        ]
        counted, *_ = in_parallel(self._store.spark, steps)
        cohorts = day_cohorts(self._index, self._days)
        logged = counted.frame(self._store.spark).filter(
            is_in_dates("kpi_date", self._days)
        )
        rows = kpis.kpis_from_counts(cohorts, logged, self._days, self._new_fallback)
        self._store.upsert(KPIS, rows.withColumn("created_at", utc_literal(run_time)))
        return counted

    def _sources(self, days: Sequence[date]) -> list[date]:
        """For each of ``days``, the last day up to it that the index had before this batch."""
        known = [_INITIAL_RUN_DATE, *sorted(self._known)]
        return [known[bisect_right(known, day) - 1] for day in days]

    def _standing(self, table: Table, days: Sequence[date]) -> DataFrame:
        """What held on ``days`` before this batch. A new day repeats the last known one."""
        sources = self._sources(days)
        rows = self._index.read(table, set(sources), self._before[table.name])
        first, from_end = (
            array_position(date_array_literal(listed), col("run_date")).cast("int")
            for listed in (sources, reversed(sources))
        )
        covered = F.slice(
            date_array_literal(days), first, len(days) + 2 - from_end - first
        )
        return rows.withColumn("run_date", explode(covered))

    def _old_entries(self, keys: KeyLookup | None) -> DataFrame:
        """The entries before this batch, each under the first affected day on which it held.

        Keys never leave, so an entry that was not fetched on its day repeats the day before.
        """
        sources = self._sources(self._days)
        rows = self._index.read(
            VERSIONS, set(sources), self._before[VERSIONS.name], keys
        )
        begins = is_in_dates("run_date", sources[:1]) | expr(
            "date(fetched_at) = run_date"
        )
        return rows.filter(begins).select(
            "shortage_key",
            greatest("run_date", lit(self._days[0])).alias("run_date"),
            struct(*_VERSION_COLUMNS).alias("old"),
        )

    def _timeline(self, records: DataFrame) -> DataFrame:
        """Entries with their ranges of days. Those that the batch ``won`` displace an ``old`` one.

        The others are there only if the batch opens a day, which needs an entry for every key.
        """
        looked_up = not self._opened and records.count() <= _MAX_LOOKUP_RECORDS
        old = self._old_entries(KeyLookup(records) if looked_up else None)
        # Fingerprints do not compress, so they are computed after the shuffle.
        by_key = records.unionByName(old, allowMissingColumns=True).repartition(
            "shortage_key"
        )
        offer = struct(*_ARRIVAL_COLUMNS, *FIELDS, record_hash().alias("record_hash"))
        in_time = Window.partitionBy("shortage_key").orderBy("run_date")
        so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = by_key.withColumn("offer", when(isnull("old"), offer)).select(
            *_VERSION_KEY_COLUMNS,
            lead("run_date").over(in_time).alias("valid_to"),
            *(
                last(side, ignorenulls=True).over(so_far).alias(side)
                for side in ("offer", "old")
            ),
        )
        later = _struct_from_alias("offer", ARRIVAL_ORDER) > _struct_from_alias(
            "old", ARRIVAL_ORDER
        )
        won = isnotnull("offer") & (isnull("old.page_id") | later)
        values = {name: col(f"offer.{name}") for name in FIELDS}
        values |= {
            name: expr(f"IF(won, offer.{name}, old.{name})")
            for name in _VERSION_COLUMNS
        }
        held = (
            ranges.filter("NOT valid_to <=> run_date")
            .withColumn("won", won)
            .withColumns(values)
        )
        change = change_type(
            *(lag(name).over(in_time) for name in ("record_hash", "status"))
        )
        timeline = held.withColumns(
            {"valid_from": col("run_date"), "change_type": change}
        )
        return timeline if self._opened else timeline.filter("won")

    def _extend_history(self, timeline: DataFrame, run_time: datetime) -> None:
        """Add days after all known ones. As in a backfill, the timeline tells what changed."""
        _, changes = reconcile_with_stored_snapshots(
            self._store, timeline, self._baselines
        )
        self._open_days(timeline)
        store_changes(
            self._store, repartition_by_day(changes, CHANGES.day), self._days, run_time
        )

    def _open_days(self, timeline: DataFrame) -> None:
        if not (days := self._opened):
            return
        entries = arrange_ranges(timeline, self._days, "run_date", days)
        taken = _to_snapshot_rows(
            self._index.replace_days(_UNCHECKED_VERSIONS, entries, days).rows
        )
        stored = self._store.read(SNAPSHOTS, days)
        store_snapshots(self._store, upsert(stored, taken, SNAPSHOTS.key), days)

    def _amend_days(self, moves: DataFrame) -> None:
        by_day = partial(
            arrange_ranges, days=self._days, name="run_date", only=self._amended
        )
        self._index.upsert(VERSIONS, by_day(moves))
        self._store.upsert(SNAPSHOTS, _to_snapshot_rows(by_day(_filter_changed(moves))))

    def _log_changes(self, keys: KeyLookup, run_time: datetime) -> None:
        """Compare all keys where a day or its baseline is new, and elsewhere only ``keys``."""
        store = self._store
        if whole := self._compared_whole:
            store_changes(
                store,
                repartition_by_day(self._compare(whole), CHANGES.day),
                whole,
                run_time,
            )
        if days := sorted(set(self._days) - set(whole)):
            found = self._compare(days, keys)
            logged = store.read(CHANGES, days, keys=keys).withColumnRenamed(
                "change_type", "logged"
            )
            compared = found.join(logged, ["change_date", "shortage_key"], "full")
            stamps = {
                "id": coalesce(
                    "id", monotonically_increasing_id() + store.next_id(CHANGES)
                ),
                "created_at": utc_literal(run_time),
            }
            wrong = repartition_by_day(
                compared.filter("NOT change_type <=> logged"), CHANGES.day
            )
            store.upsert(CHANGES, wrong.withColumns(stamps))

    def _count_new(self, keys: KeyLookup, before: NewChangeCounts) -> NewChangeCounts:
        """Move a known count by what the batch's keys gained and lost; count other days whole."""

        def steps(changes: DataFrame, sign: int) -> DataFrame:
            new = changes.filter(col("change_type") == NEW)
            return new.selectExpr(CHANGES.day, f"{sign} AS step")

        carried = {*self._days} & (before.by_day.keys() - self._compared_whole)
        recounted = {*self._days} - carried
        read = partial(self._store.read, CHANGES)
        signed = steps(read(recounted), 1)
        if carried:
            signed = signed.union(steps(read(carried, keys=keys), 1))
            signed = signed.union(steps(read(carried, before.version, keys), -1))
        counts = {**before.by_day, **dict.fromkeys(recounted, 0)}
        for day, step in signed.groupBy(CHANGES.day).sum("step").collect():
            counts[day] += step
        return NewChangeCounts(self._store.version(CHANGES), counts)

    def _compare(
        self, days: Sequence[date], keys: KeyLookup | None = None
    ) -> DataFrame:
        baselines = {day: self._baselines[day] for day in days}
        snapshots = self._store.read(SNAPSHOTS, {*days, *baselines.values()}, keys=keys)
        return changes_since_baselines(snapshots, baselines)

    def _count(self, moves: DataFrame) -> None:
        """Store the counts that the moves change, and all those of a new day."""
        displaced = moves.filter("old IS NOT NULL").select("run_date", "old.*")
        steps = _to_cohort_deltas(moves, 1).union(_to_cohort_deltas(displaced, -1))
        standing = self._standing(COHORTS, self._days).withColumn(
            "stored", when(is_in_dates("run_date", self._amended), col("key_count"))
        )
        counts = _aggregate_changed_counts(standing.select(*steps.columns).union(steps))
        self._index.upsert(COHORTS, repartition_by_day(counts, "run_date"))

    def _load(self, moves: DataFrame, indexed_at: datetime) -> None:
        """Upsert the newest records. A run's later page also makes all of that run's rows later."""
        for day in self._amended:
            old, new = self._known[day], self.runs[day]
            if indexed_at < old < new:
                self._store.restamp(CLEAN, old, new)
            elif old < new:
                # Rows that this run never loaded may have the old time too, so it must go by key.
                newest = self._standing(VERSIONS, self._days[-1:])
                loaded = newest.filter(
                    f"page_id IS NOT NULL AND date(fetched_at) = DATE '{day}'"
                )
                rows = self._store.read(CLEAN, keys=KeyLookup(loaded))
                self._store.upsert(
                    CLEAN, rows.withColumn("ingested_at", utc_literal(new))
                )
        winners = moves.filter("valid_to IS NULL").withColumn(
            "run_date", to_date("fetched_at")
        )
        self._store.upsert(
            CLEAN,
            with_ingested_at(winners, {day: self.runs[day] for day in self._days}),
        )


def _struct_from_alias(side: str, names: Sequence[str]) -> Column:
    return struct(*(col(f"{side}.{name}").alias(name) for name in names))


def _filter_changed(moves: DataFrame) -> DataFrame:
    return moves.filter(
        ~struct(*SNAPSHOT_VALUES).eqNullSafe(_struct_from_alias("old", SNAPSHOT_VALUES))
    )


def _to_snapshot_rows(entries: DataFrame) -> DataFrame:
    return entries.withColumnRenamed("run_date", SNAPSHOTS.day).select(
        *SNAPSHOTS.columns
    )


def _to_cohort_deltas(entries: DataFrame, sign: int) -> DataFrame:
    tally = "date(fetched_at) AS loaded_on", f"{sign}L AS key_count", "0L AS stored"
    return kpis.with_cohort(entries).selectExpr("run_date", *kpis.COHORT, *tally)


def _aggregate_changed_counts(steps: DataFrame) -> DataFrame:
    """The sums that differ from what is ``stored``. Past load days no longer tell cohorts apart."""
    pending = steps.withColumn(
        "loaded_on", expr("IF(loaded_on >= run_date, loaded_on, NULL)")
    )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("key_count", "stored"))
    changed = (
        pending.groupBy("run_date", *_COHORT_COLUMNS)
        .agg(*sums)
        .filter("key_count != stored")
    )
    return changed.withColumn("cohort", to_json(struct(*_COHORT_COLUMNS)))
