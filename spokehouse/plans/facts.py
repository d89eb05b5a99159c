"""Load: build fact rows from trips with six dimension key lookups, and quarantine rejected trips."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    when,
)

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.constraints import (
    find_foreign_key_violations,
    enforce_constraints,
    find_duplicate_keys,
)
from spokehouse.operators.joins import bloom_prefilter, union_all
from spokehouse.operators.lookups import build_duplicate_key_lookup
from spokehouse.operators.numbering import choose_block_bits
from spokehouse.operators.totals import sum_of, with_preceding_aggregates
from spokehouse.plans.designs import StarDesign, UniqueConstraint
from spokehouse.plans.dimensions import join_dimension_keys, read_member_keys
from spokehouse.schema import DIMENSION_KEYS, FACT, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import Warehouse

LOADED = "loaded"
UNKNOWN_STATION = "unknown_station"

# Maps each station foreign key to the column that preserves the natural key if the lookup fails.
UNMATCHED_CODE_COLUMNS = {
    "start_station_key": "unmatched_start",
    "end_station_key": "unmatched_end",
}

_TIME_KEYS = ["start_time_key", "end_time_key"]

# Maximum number of trips whose keys are broadcast for the semi-join against earlier loads.
_FEW_TRIPS = 500_000

# Up to this many conflicting keys, Spark broadcasts them automatically.
_MAX_BROADCAST_CONFLICT_KEYS = 1_000

REJECTED_TRIPS = TableSpec(
    "refused_trips",
    {
        "src_row": "bigint",
        "ride_id": "string",
        **dict.fromkeys(DIMENSION_KEYS, "bigint"),
        **dict.fromkeys(UNMATCHED_CODE_COLUMNS.values(), "string"),
        "outcome": "string",
    },
    bucket_by="ride_id",
)
WITHDRAWN_FACTS = replace(FACT, name="withdrawn_facts").plus(written_by="bigint")


def load_facts(
    warehouse: Warehouse, design: StarDesign, trips: DataFrame, load: int
) -> int:
    """Write the trips to the fact table under ``load`` and return the number of rows written.

    Keys are looked up in the stored dimensions, so those must be extended first. Rejected trips
    are written to ``refused_trips`` with the reason. The design's unique, primary and foreign key
    constraints are validated before anything is written. ``trip_key`` continues the existing
    sequence without gaps, in arrival order as given by ``src_row``, which must be unique.
    """
    conformed = design.conform(trips)
    members = {
        name: read_member_keys(warehouse, dimension, conformed, load)
        for name, dimension in design.dimensions.items()
    }
    deferred_members = (
        {} if _validation_needs_time_keys(design) else {"time": members.pop("time")}
    )
    keyed_trips = resolve_dimension_keys(conformed, design, members)
    if design.awaits_stations and load in warehouse.loads(design.tables["station"]):
        keyed_trips = keyed_trips.unionByName(
            _get_resolved_pending_trips(warehouse, design, members["station"], load)
        )
        # Resolved pending trips may reference times outside this batch, so read the full dimension.
        members["time"] = warehouse.read(design.tables["time"], before=load + 1)

    with ScratchDirectory(warehouse.spark, dense=True) as scratch:
        max_time_key = warehouse.last_key(design.tables["time"], before=load)
        has_existing_times = (
            lit(False) if deferred_members else greatest(*_TIME_KEYS) <= max_time_key
        )
        keyed_trips, metrics = scratch.measure(
            keyed_trips.withColumn("outcome", _missing_value_reason(design)),
            trips=count("*"),
            first_row=F.min("src_row"),
            last_row=F.max("src_row"),
            at_old_times=count_if(has_existing_times),
        )
        candidates = keyed_trips.filter("outcome IS NULL").drop("outcome")
        history = _history(warehouse, design, load)

        def find_history_matches(constraint: UniqueConstraint) -> DataFrame:
            if set(_TIME_KEYS) <= set(constraint.columns):
                # A trip can only duplicate an earlier one if both its times already exist, which is rare.
                probe_keys = candidates.filter(has_existing_times).select(*_TIME_KEYS)
                return _find_matching_history(history, probe_keys, metrics.at_old_times)
            return _find_matching_history(
                history, candidates.select(*constraint.columns), metrics.trips
            )

        def find_duplicates() -> DataFrame:
            conflicts = scratch.materialize(
                _resolve_key_conflicts(
                    candidates, design, scratch, find_history_matches
                )
            )
            accepted = conflicts.filter(col("outcome") == LOADED)
            enforce_constraints(
                {
                    **_find_unique_key_violations(accepted, design),
                    **_find_fatal_duplicates(conflicts, design),
                }
            )
            return conflicts.filter(col("outcome") != LOADED)

        duplicates, _, max_key = run_concurrently(
            warehouse.spark,
            find_duplicates,
            lambda: enforce_constraints(
                _find_foreign_key_violations(candidates, design, members)
            ),
            lambda: get_max_trip_key(warehouse, design, load),
        )
        rejected, time_keys = (
            keyed_trips.filter("outcome IS NOT NULL").unionByName(duplicates),
            None,
        )
        if deferred_members:
            rejected, time_keys = _resolve_time_keys(
                rejected, candidates, design, deferred_members, scratch
            )
        facts = _assign_trip_keys(candidates, duplicates, time_keys, metrics, max_key)
        loaded_count, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(design.fact, facts, load),
            lambda: warehouse.write(REJECTED_TRIPS, rejected, load),
        )
    return loaded_count


def get_max_trip_key(warehouse: Warehouse, design: StarDesign, load: int) -> int:
    """Return the highest key assigned before ``load``, including withdrawn keys that exports may use."""
    withdrawn_max_keys = (
        warehouse.last_key(WITHDRAWN_FACTS, before=withdrawal_load + 1)
        for withdrawal_load in warehouse.loads(WITHDRAWN_FACTS)
    )
    return max([warehouse.last_key(design.fact, before=load), *withdrawn_max_keys])


def resolve_dimension_keys(
    trips: DataFrame, design: StarDesign, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each conformed trip's six natural keys with surrogate keys, or null if unmatched.

    ``members`` holds a (member, key) DataFrame per dimension. Designs list time last, so the string
    columns are pruned before the two lookups that shuffle. For any dimension missing from
    ``members``, the trips keep their natural keys.
    """
    skipped_lookups = {}
    for name, dimension in design.dimensions.items():
        if name not in members:
            skipped_lookups |= dimension.lookups
            continue
        trips = join_dimension_keys(trips, dimension, members[name])
        if name == "station":
            trips = trips.withColumns(
                {
                    UNMATCHED_CODE_COLUMNS[key]: expr(
                        f"if({key} IS NULL, string({member}), NULL)"
                    )
                    for key, member in dimension.lookups.items()
                }
            )
    key_columns = (skipped_lookups.get(key, key) for key in DIMENSION_KEYS)
    return trips.select(
        "src_row", "ride_id", *key_columns, *UNMATCHED_CODE_COLUMNS.values()
    )


def assign_load_outcomes(keyed_trips: DataFrame, design: StarDesign) -> DataFrame:
    """Add each keyed trip's ``outcome`` for an initial load: ``loaded`` or the rejection reason.

    A trip with all required values is a candidate. It is loaded unless it shares a unique key with
    an earlier candidate, whether or not that candidate was loaded.
    """
    scratch = ScratchDirectory(keyed_trips.sparkSession)
    keyed_trips = keyed_trips.drop("outcome")
    missing_reason = _missing_value_reason(design)
    conflicts = _resolve_key_conflicts(
        keyed_trips.filter(missing_reason.isNull()), design, scratch
    ).select("src_row", "outcome")
    with_outcomes = keyed_trips.join(scratch.materialize(conflicts), "src_row", "left")
    return with_outcomes.withColumn(
        "outcome", coalesce(missing_reason, "outcome", lit(LOADED))
    )


def find_constraint_violations(
    facts: DataFrame, design: StarDesign, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the violations of each of the design's constraints in the stored facts."""
    members = {name: warehouse.read(design.tables[name]) for name in design.dimensions}
    return {
        "unique (trip_key)": find_duplicate_keys(facts, ["trip_key"]),
        **_find_unique_key_violations(facts, design),
        **_find_foreign_key_violations(facts, design, members),
    }


def get_pending_trips(warehouse: Warehouse, design: StarDesign) -> DataFrame:
    """Return the rejected trips that reference a station still missing from the dimension."""
    station_dim = design.dimensions["station"]
    station_keys = warehouse.read(station_dim.table).select(
        station_dim.member, station_dim.key
    )
    return _retry_station_lookups(warehouse.read(REJECTED_TRIPS), station_keys).filter(
        ~all_not_null(*UNMATCHED_CODE_COLUMNS)
    )


def _validation_needs_time_keys(design: StarDesign) -> bool:
    """Return whether validation needs time keys. Pending trips store only keys, not timestamps."""
    unique_columns = {
        name for constraint in design.unique_keys for name in constraint.columns
    }
    return design.awaits_stations or not unique_columns.union(
        design.fallible_keys
    ).isdisjoint(_TIME_KEYS)


def _resolve_time_keys(
    rejected: DataFrame,
    candidates: DataFrame,
    design: StarDesign,
    members: Mapping[str, DataFrame],
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Return the rejected trips with time keys, and the candidates' validated time keys by ``src_row``.

    Both lookups shuffle, so the candidates are first projected to ``src_row`` and their timestamps.
    """
    dimension = design.dimensions["time"]
    candidate_times = candidates.select("src_row", *dimension.lookups.values())
    combined = rejected.unionByName(candidate_times, allowMissingColumns=True)
    with_time_keys = join_dimension_keys(combined, dimension, members["time"]).select(
        *REJECTED_TRIPS.columns
    )
    with_time_keys = scratch.materialize(with_time_keys)
    time_keys = with_time_keys.filter("outcome IS NULL").select("src_row", *_TIME_KEYS)
    enforce_constraints(_find_foreign_key_violations(time_keys, design, members))
    return with_time_keys.filter("outcome IS NOT NULL"), time_keys


def _find_unique_key_violations(
    facts: DataFrame, design: StarDesign
) -> dict[str, DataFrame]:
    return {
        f"unique ({', '.join(constraint.columns)})": find_duplicate_keys(
            facts.filter(constraint.applies_to), constraint.columns
        )
        for constraint in design.unique_keys
    }


def _find_foreign_key_violations(
    facts: DataFrame, design: StarDesign, members: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    dimensions = {name: design.dimensions[name] for name in members}
    foreign_keys = (
        key for dimension in dimensions.values() for key in dimension.lookups
    )
    required_keys = [
        key
        for key in foreign_keys
        if not (design.keeps_unmatched and key in UNMATCHED_CODE_COLUMNS)
    ]
    violations = {"keys not null": facts.filter(~all_not_null(*required_keys))}
    for name, dimension in dimensions.items():
        parent_keys = members[name].select(dimension.key)
        violations[f"foreign key to {name}"] = find_foreign_key_violations(
            facts, dimension.lookups, parent_keys
        )
    return violations


def _find_fatal_duplicates(
    conflicts: DataFrame, design: StarDesign
) -> dict[str, DataFrame]:
    fatal_outcomes = (
        constraint.outcome for constraint in design.unique_keys if constraint.is_fatal
    )
    return {
        outcome: conflicts.filter(col("outcome") == outcome)
        for outcome in fatal_outcomes
    }


def _missing_value_reason(design: StarDesign) -> Column:
    reasons = []
    if design.needs_ride_id:
        reasons.append(when(isnull("ride_id"), "no_ride_id"))
    if not design.keeps_unmatched:
        missing_code_sql = " OR ".join(
            f"({key} IS NULL AND {code} IS NULL)"
            for key, code in UNMATCHED_CODE_COLUMNS.items()
        )
        reasons.append(when(expr(missing_code_sql), "no_code"))
        reasons.append(when(~all_not_null(*UNMATCHED_CODE_COLUMNS), UNKNOWN_STATION))
    if design.fallible_keys:
        reasons.append(when(~all_not_null(*design.fallible_keys), "no_member"))
    return coalesce(*reasons, lit(None).cast("string"))


def _history(warehouse: Warehouse, design: StarDesign, load: int) -> list[DataFrame]:
    """Return the candidates from earlier loads: loaded facts and trips rejected as duplicates."""
    is_duplicate = col("outcome").isin(
        [constraint.outcome for constraint in design.unique_keys]
    )
    duplicates = warehouse.read(REJECTED_TRIPS, before=load).filter(is_duplicate)
    return [warehouse.read(design.fact, before=load), duplicates]


def _find_matching_history(
    history: Iterable[DataFrame], keys: DataFrame, key_count: int
) -> DataFrame:
    """Return the candidates from earlier loads that match ``keys``, which has ``key_count`` rows.

    Small key sets are broadcast. Large sets of ride IDs use a bucketed join, so the stored rows are
    never shuffled. To preserve bucketing, each table is joined before the union.
    """
    if key_count <= _FEW_TRIPS:
        keys = broadcast(keys if key_count else keys.limit(0))
    matches = (df.join(keys, keys.columns, "left_semi") for df in history)
    return union_all(map(REJECTED_TRIPS.conform, matches))


def _resolve_key_conflicts(
    candidates: DataFrame,
    design: StarDesign,
    scratch: ScratchDirectory,
    find_history_matches: Callable[[UniqueConstraint], DataFrame] | None = None,
) -> DataFrame:
    """Return candidates that share a unique key within the batch or with history, with their outcome.

    Each candidate is exploded into one row per unique constraint. A single aggregation finds the few
    duplicate keys, and only those are joined back, after a Bloom prefilter if there are many.
    """
    key_columns = sorted(
        {name for constraint in design.unique_keys for name in constraint.columns}
    )

    def build_key_struct(constraint: UniqueConstraint) -> Column:
        fields = (
            f"if({name in constraint.columns}, {name}, NULL) AS {name}"
            for name in key_columns
        )
        struct_sql = f"struct({design.unique_keys.index(constraint)} AS rule, {', '.join(fields)})"
        return expr(f"if({constraint.applies_to}, {struct_sql}, NULL) AS claim")

    exploded = candidates.withColumn(
        "claim", explode(array(*map(build_key_struct, design.unique_keys)))
    )
    all_keys = exploded.select("claim", "src_row")
    for constraint in design.unique_keys if find_history_matches else ():
        all_keys = all_keys.union(
            find_history_matches(constraint).select(
                build_key_struct(constraint), lit(None)
            )
        )
    row_to_keep = expr("if(count(src_row) = count(*), min(src_row), NULL)")
    duplicate_keys = build_duplicate_key_lookup(
        all_keys.filter("claim IS NOT NULL"), ["claim"], scratch, winner=row_to_keep
    )
    if duplicate_keys.metrics.key_count > _MAX_BROADCAST_CONFLICT_KEYS:
        exploded = bloom_prefilter(exploded, duplicate_keys.table.select("claim"))

    first_violation_index = expr("min(if(src_row = winner, NULL, claim.rule))")
    outcome = get(
        lit([constraint.outcome for constraint in design.unique_keys]),
        first_violation_index,
    )
    conflicts = duplicate_keys.join(exploded).groupBy(*candidates.columns)
    return conflicts.agg(coalesce(outcome, lit(LOADED)).alias("outcome"))


def _assign_trip_keys(
    candidates: DataFrame,
    duplicates: DataFrame,
    time_keys: DataFrame | None,
    metrics: Row,
    max_key: int,
) -> DataFrame:
    """Drop the duplicates from the candidates and assign a ``trip_key`` to each remaining row.

    Each duplicate adds a -1 marker row just before its candidate, so one shuffle both filters and
    numbers the rows. Deferred ``time_keys`` sort before both and are attached in the same pass.
    """
    markers, carried_columns = duplicates.selectExpr("src_row", "-1 AS step"), []
    if time_keys is not None:
        markers, carried_columns = (
            markers.unionByName(time_keys, allowMissingColumns=True),
            _TIME_KEYS,
        )
    with_running_count = with_preceding_aggregates(
        candidates.withColumn("step", lit(1)).unionByName(
            markers, allowMissingColumns=True
        ),
        {"facts_before": sum_of("step")},
        position="src_row",
        ties=["step"],
        from_tie=["step", *carried_columns],
        block_bits=choose_block_bits(
            metrics.trips, metrics.first_row, metrics.last_row
        ),
    )
    facts = with_running_count.filter(
        "step = 1 AND tied_step IS NULL AND src_row IS NOT NULL"
    )
    key_columns = {key: col(f"tied_{key}") for key in carried_columns}
    key_columns["trip_key"] = coalesce("facts_before", lit(0)) + (max_key + 1)
    return facts.withColumns(key_columns)


def _retry_station_lookups(rejected: DataFrame, stations: DataFrame) -> DataFrame:
    retried = rejected.filter(col("outcome") == UNKNOWN_STATION).drop("outcome")
    for key, code in UNMATCHED_CODE_COLUMNS.items():
        retried = (
            retried.join(stations.toDF(code, "_found"), code, "left")
            .withColumn(key, coalesce(key, "_found"))
            .drop("_found")
        )
    return retried


def _get_resolved_pending_trips(
    warehouse: Warehouse, design: StarDesign, stations: DataFrame, load: int
) -> DataFrame:
    """Return the pending trips whose last missing station was added in this load."""
    rejected = warehouse.read(REJECTED_TRIPS, before=load)
    matched = _retry_station_lookups(rejected, stations).filter(
        all_not_null(*UNMATCHED_CODE_COLUMNS)
    )
    has_new_station = greatest(*UNMATCHED_CODE_COLUMNS) > warehouse.last_key(
        design.tables["station"], before=load
    )
    return matched.filter(has_new_station).withColumns(
        dict.fromkeys(UNMATCHED_CODE_COLUMNS.values(), lit(None))
    )
