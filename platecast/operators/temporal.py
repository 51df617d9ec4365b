"""Point-in-time joins and aggregations.

An *anchor* is a dated row to compute features for, such as an inspection. *Evidence* consists of dated rows for the
same *entity*, such as a restaurant's reviews. An anchor is never matched to evidence dated after it. Undated snapshot
attributes, like an author's review count, cannot be made point-in-time correct by any join.

Window functions here run over one row per entity and calendar day, so their partition size does not depend on how
many rows an entity has per day.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from platecast.functions.numbers import coalesce_zero
from platecast.operators.joins import skew_join
from platecast.operators.ordering import with_row_index

_BUCKETS_PER_SPAN = 4


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the ID and date columns for entities, anchors and evidence."""

    entity: str = "restaurant_id"
    anchor_id: str = "inspection_id"
    anchor_date: str = "inspection_date"
    evidence_id: str = "evidence_id"
    evidence_date: str = "evidence_date"

    @property
    def anchor_day(self) -> list[str]:
        """The (entity, anchor date) key. Anchors that share it match the same evidence."""
        return [self.entity, self.anchor_date]

    @property
    def age(self) -> Column:
        """The number of days from the evidence date to the anchor date."""
        return datediff(self.anchor_date, self.evidence_date)


@dataclass(frozen=True)
class AgeWindow:
    """A lookback window, as an inclusive range of evidence ages in days. ``max_age=None`` means unbounded."""

    min_age: int = 0
    max_age: int | None = None

    def holds(self, age: Column) -> Column:
        """Return whether ``age`` falls within the window."""
        return (
            age >= self.min_age
            if self.max_age is None
            else age.between(self.min_age, self.max_age)
        )


INSPECTION_ROLES = ColumnRoles()
THROUGH_ANCHOR_DAY = AgeWindow()
BEFORE_ANCHOR_DAY = AgeWindow(min_age=1)
LAST_YEAR = AgeWindow(max_age=365)


def distinct_anchor_days(
    anchors: DataFrame, roles: ColumnRoles = INSPECTION_ROLES
) -> DataFrame:
    """Return one row per entity and anchor date, with ``n_anchors``, so daily work is not repeated per anchor."""
    return anchors.groupBy(*roles.anchor_day).agg(count("*").alias("n_anchors"))


def join_daily_results(
    anchors: DataFrame,
    daily_df: DataFrame,
    how: str = "inner",
    roles: ColumnRoles = INSPECTION_ROLES,
) -> DataFrame:
    """Join results computed per entity and day to the anchors. Anchors without IDs are assumed to be at daily grain."""
    if roles.anchor_id not in anchors.columns:
        return anchors.join(daily_df, roles.anchor_day, how)
    return skew_join(
        anchors, daily_df, roles.anchor_day, how, spread_by=roles.anchor_id
    )


def gap_days(roles: ColumnRoles = INSPECTION_ROLES) -> Column:
    """Return the days since the entity's previous anchor date, or 0 for its first. Expects distinct anchor days."""
    previous_date = lag(roles.anchor_date).over(
        Window.partitionBy(roles.entity).orderBy(roles.anchor_date)
    )
    return coalesce_zero(datediff(roles.anchor_date, previous_date)).alias("gap_days")


def with_gap_days(
    anchors: DataFrame, roles: ColumnRoles = INSPECTION_ROLES
) -> DataFrame:
    """Add :func:`gap_days` to each anchor. Anchors with the same entity and date get the same value."""
    return join_daily_results(
        anchors,
        distinct_anchor_days(anchors, roles).select(*roles.anchor_day, gap_days(roles)),
        roles=roles,
    )


def aggregate_by_anchor_day(
    anchors: DataFrame,
    evidence: DataFrame,
    lookback: AgeWindow,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
    roles: ColumnRoles = INSPECTION_ROLES,
) -> DataFrame:
    """Return :func:`distinct_anchor_days` with evidence aggregated over the lookback window, without a range join.

    Evidence is pre-aggregated to one row per entity and day before the shuffle, and the window sums are derived from
    running totals. Anchor days without evidence are kept, with sums of 0. ``minima`` ignore ``max_age``.
    """
    minima = minima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(minima, F.min)}
    measures = evidence.where(col(roles.evidence_date).isNotNull()).select(
        roles.entity,
        col(roles.evidence_date).alias(roles.anchor_date),
        *(value.alias(name) for name, value in {**sums, **minima}.items()),
    )
    anchor_markers = anchors.select(*roles.anchor_day, lit(True).alias("_asked"))
    daily_df = (
        measures.unionByName(anchor_markers, allowMissingColumns=True)
        .groupBy(*roles.anchor_day)
        .agg(
            count("_asked").alias("n_anchors"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
    )
    entity_window = Window.partitionBy(roles.entity).orderBy("_day")

    def running_agg(aggregate: Column, min_age: int) -> Column:
        return aggregate.over(
            entity_window.rangeBetween(Window.unboundedPreceding, -min_age)
        )

    def lookback_sum(name: str) -> Column:
        expired_sum = (
            0
            if lookback.max_age is None
            else coalesce_zero(running_agg(F.sum(name), lookback.max_age + 1))
        )
        return coalesce_zero(running_agg(F.sum(name), lookback.min_age)) - expired_sum

    columns = {name: lookback_sum(name) for name in sums} | {
        name: running_agg(F.min(name), lookback.min_age) for name in minima
    }
    aggregated = daily_df.withColumn("_day", unix_date(roles.anchor_date)).withColumns(
        columns
    )
    return aggregated.where("n_anchors > 0").drop("_day")


def with_past_sums(
    anchors: DataFrame,
    evidence: DataFrame,
    lookback: AgeWindow,
    sums: Mapping[str, Column],
    roles: ColumnRoles = INSPECTION_ROLES,
) -> DataFrame:
    """Add the sums from :func:`aggregate_by_anchor_day` to every anchor."""
    daily_df = aggregate_by_anchor_day(anchors, evidence, lookback, sums, roles=roles)
    return join_daily_results(anchors, daily_df.drop("n_anchors"), roles=roles)


def with_future_sums(
    evidence: DataFrame,
    anchors: DataFrame,
    lookback: AgeWindow,
    sums: Mapping[str, Column],
    roles: ColumnRoles = INSPECTION_ROLES,
) -> DataFrame:
    """Add sums over the matching anchors to each dated evidence row, by running :func:`with_past_sums` in reverse time."""

    def with_negated_date(df: DataFrame, date_col: str) -> DataFrame:
        return df.withColumn("_mirrored", date_from_unix_date(-unix_date(date_col)))

    swapped_roles = ColumnRoles(
        roles.entity, roles.evidence_id, "_mirrored", roles.anchor_id, "_mirrored"
    )
    dated = with_negated_date(
        evidence.where(col(roles.evidence_date).isNotNull()), roles.evidence_date
    )
    return with_past_sums(
        dated,
        with_negated_date(anchors, roles.anchor_date),
        lookback,
        sums,
        roles=swapped_roles,
    ).drop("_mirrored")


def age_range(
    anchors: DataFrame,
    evidence: DataFrame,
    lookback: AgeWindow,
    roles: ColumnRoles = INSPECTION_ROLES,
) -> tuple[int | None, int | None]:
    """Return the min and max ``age_days`` of :func:`join_past_evidence` without joining; ``None`` if nothing matches."""
    day = col("_day")
    is_anchor_day = col("_asked")

    def select_days(df: DataFrame, date_col: str, is_anchor: bool) -> DataFrame:
        return df.select(
            roles.entity,
            unix_date(date_col).alias("_day"),
            lit(is_anchor).alias("_asked"),
        ).dropna()

    days = (
        select_days(anchors, roles.anchor_date, True)
        .union(select_days(evidence, roles.evidence_date, False))
        .distinct()
    )
    frame_start = (
        Window.unboundedPreceding if lookback.max_age is None else -lookback.max_age
    )
    window = (
        Window.partitionBy(roles.entity)
        .orderBy(day)
        .rangeBetween(frame_start, -lookback.min_age)
    )
    evidence_day = when(~is_anchor_day, day)
    ages = days.withColumns(
        {
            "_least": day - F.max(evidence_day).over(window),
            "_greatest": day - F.min(evidence_day).over(window),
        }
    )
    return tuple(
        ages.where(is_anchor_day).agg(F.min("_least"), F.max("_greatest")).first()
    )


def align_evidence_dates(
    evidence: DataFrame,
    anchors: DataFrame,
    lookback: AgeWindow,
    roles: ColumnRoles = INSPECTION_ROLES,
) -> DataFrame:
    """Shift each evidence row to the latest date that matches exactly the same anchor days.

    An entity has at most two such dates per anchor day, so additive evidence can be pre-aggregated by date before the
    join. Evidence that has no date or matches no anchor is dropped.
    """
    entity_col = roles.entity
    date_col = roles.evidence_date
    anchor_date = col(roles.anchor_date)
    deltas = [
        struct(
            (anchor_date - lookback.min_age).alias(date_col), lit(1).alias("_change")
        )
    ]
    if lookback.max_age is not None:
        deltas.append(
            struct(
                (anchor_date - (lookback.max_age + 1)).alias(date_col),
                lit(-1).alias("_change"),
            )
        )
    boundaries = anchors.select(entity_col, inline(array(*deltas)))
    dates = (
        evidence.select(entity_col, date_col)
        .dropna()
        .unionByName(boundaries, allowMissingColumns=True)
    )
    newest_first = Window.partitionBy(entity_col).orderBy(desc(date_col))
    date_mapping = (
        dates.groupBy(entity_col, date_col)
        .agg(F.sum("_change").alias("_change"))
        .select(
            entity_col,
            date_col,
            F.min(when(col("_change").isNotNull(), col(date_col)))
            .over(newest_first)
            .alias("_moved"),
            F.sum("_change").over(newest_first).alias("_audience"),
        )
    )
    joined = skew_join(
        evidence,
        date_mapping.where("_audience > 0"),
        [entity_col, date_col],
        spread_by=roles.evidence_id,
    )
    return joined.withColumn(date_col, col("_moved")).select(*evidence.columns)


def join_past_evidence(
    anchors: DataFrame,
    evidence: DataFrame,
    lookback: AgeWindow,
    roles: ColumnRoles = INSPECTION_ROLES,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join each anchor to its evidence in the lookback window, adding ``age_days``. Evidence may be a stream.

    For a bounded window the join key includes a time bucket, so evidence is only compared with anchors close in time.
    If the evidence is expensive to compute, pass a cheaper proxy for it as ``count_on`` to detect skewed keys.
    """
    join_keys = [roles.entity]
    if lookback.max_age is not None:
        bucket_width = (lookback.max_age - lookback.min_age) // _BUCKETS_PER_SPAN + 1
        day = unix_date(roles.anchor_date)
        buckets = sequence(
            floor((day - lookback.max_age) / bucket_width),
            floor((day - lookback.min_age) / bucket_width),
        )
        anchors = anchors.withColumn("_bucket", explode(buckets))
        evidence_bucket = floor(unix_date(roles.evidence_date) / bucket_width)
        evidence = evidence.withColumn("_bucket", evidence_bucket)
        count_on = count_on and count_on.withColumn("_bucket", evidence_bucket)
        join_keys.append("_bucket")
    pairs = _join_evidence_to_anchors(
        evidence, anchors, join_keys, roles, count_on
    ).drop("_bucket")
    return pairs.withColumn("age_days", roles.age).where(
        lookback.holds(col("age_days"))
    )


def join_masked_evidence(
    anchors: DataFrame, evidence: DataFrame, roles: ColumnRoles = INSPECTION_ROLES
) -> DataFrame:
    """Join each anchor to all evidence for its entity, adding ``age_days``. Future evidence is kept but nulled out.

    An anchor whose entity has no evidence produces one row with null evidence columns.
    """
    evidence_columns = [name for name in evidence.columns if name != roles.entity]
    is_visible = coalesce(roles.age >= 0, lit(True))
    masked_columns = {name: when(is_visible, col(name)) for name in evidence_columns}
    pairs = _join_evidence_to_anchors(evidence, anchors, [roles.entity], roles)
    pairs = pairs.withColumns(
        {**masked_columns, "age_days": when(is_visible, roles.age)}
    )
    entities_with_evidence = evidence.select(roles.entity).distinct()
    unmatched = skew_join(
        anchors,
        entities_with_evidence,
        [roles.entity],
        "left_anti",
        spread_by=roles.anchor_id,
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True).select(
        *anchors.columns, *evidence_columns, "age_days"
    )


@dataclass(frozen=True)
class Timeline:
    """Dated evidence with a global row index, ordered by entity, then date descending, then ID.

    Each anchor's evidence is a contiguous index range, so the recency rank is an offset from the start of that range.
    No single task has to sort an anchor's evidence, however skewed the data is.
    """

    rows: DataFrame
    roles: ColumnRoles = INSPECTION_ROLES

    @classmethod
    def of(
        cls, evidence: DataFrame, roles: ColumnRoles = INSPECTION_ROLES
    ) -> "Timeline":
        """Index the dated evidence. All columns go through the sort and are materialized, so pass only those needed."""
        dated = evidence.where(col(roles.evidence_date).isNotNull())
        sort_order = [roles.entity, desc(roles.evidence_date), roles.evidence_id]
        return cls(with_row_index(dated, sort_order, "timeline_position"), roles)

    def ranked(
        self,
        anchors: DataFrame,
        lookback: AgeWindow = LAST_YEAR,
        keep_empty: bool = False,
        selected_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Return :func:`join_past_evidence` with ``recency_rank`` (0 for the newest) and the anchor's ``n_evidence``.

        With ``keep_empty``, an anchor with no evidence in the window produces one row with null evidence columns.
        ``selected_rows`` is :attr:`rows` after any joins and filters, which are cheaper to apply before joining to
        anchors. Ranks are still computed over all evidence.
        """
        index_ranges = join_daily_results(
            anchors, self._runs(anchors, lookback).drop("n_anchors"), roles=self.roles
        )
        pairs = self._pairs(
            index_ranges,
            self.rows if selected_rows is None else selected_rows,
            lookback,
        )
        unmatched = index_ranges.where("n_evidence = 0").drop("_newest")
        return (
            pairs.unionByName(unmatched, allowMissingColumns=True)
            if keep_empty
            else pairs
        )

    def ranked_by_day(
        self,
        anchors: DataFrame,
        lookback: AgeWindow = LAST_YEAR,
        selected_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Return :meth:`ranked` at the grain of :func:`distinct_anchor_days`."""
        return self._pairs(
            self._runs(anchors, lookback),
            self.rows if selected_rows is None else selected_rows,
            lookback,
        )

    def _runs(self, anchors: DataFrame, lookback: AgeWindow) -> DataFrame:
        minima = {"_newest": col("timeline_position")}
        return aggregate_by_anchor_day(
            anchors, self.rows, lookback, {"n_evidence": lit(1)}, minima, self.roles
        )

    def _pairs(
        self, index_ranges: DataFrame, evidence: DataFrame, lookback: AgeWindow
    ) -> DataFrame:
        rank = (col("timeline_position") - col("_newest")).cast("int")
        pairs = join_past_evidence(
            index_ranges.where("n_evidence > 0"), evidence, lookback, self.roles
        )
        return pairs.withColumn("recency_rank", rank).drop(
            "_newest", "timeline_position"
        )


def _join_evidence_to_anchors(
    evidence: DataFrame,
    anchors: DataFrame,
    join_keys: list[str],
    roles: ColumnRoles,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join evidence to anchors, handling skew on either side. A side without IDs is assumed to be at daily grain."""
    evidence_salt_col = (
        roles.evidence_id
        if roles.evidence_id in evidence.columns
        else roles.evidence_date
    )
    anchor_salt_col = roles.anchor_id if roles.anchor_id in anchors.columns else None
    return skew_join(
        evidence,
        anchors,
        join_keys,
        spread_by=evidence_salt_col,
        spread_other_by=anchor_salt_col,
        count_on=count_on,
    )
