"""Probabilistic record linkage between an export and the stored employees, even where id and email differ.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969): each comparison contributes a positive or negative
match weight, based on how much likelier its outcome is for a match than for a non-match. No labelled pairs are needed.
Exact matches on id and email provide the m probabilities, which reflect typos and address changes. Pairing the same
records with other employees provides the u probabilities, which reflect chance agreement.

A pair's score depends only on its agreement pattern. So instead of comparing pairs, each record generates a blocking
key for every pattern that would meet the threshold, and takes the best-scoring key that an employee shares. This finds
the exact best match among all employees, with a fixed amount of work per record however common its values are.

Each person has many blocking keys, so they are shuffled with only a numeric id. Full identities are joined back only
for each record's best match.
"""

import math
from contextlib import AbstractContextManager
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import standardise
from rowsieve.functions.text import fingerprint, fold
from rowsieve.operators.joins import lookup, lookup_aggregates
from rowsieve.settings import overriding, get_shuffle_partitions
from rowsieve.workspace import Snapshot, snapshot

# A comparison's level is the 1-based position of the last listed field that agrees, or 0 if none does.
# Postal code and address change together when someone moves, so they form a single comparison.
COMPARISONS = (
    ["first_name"],
    ["last_name_sound", "last_name"],
    ["birth_date"],
    ["zip_code", "address"],
)

_IDENTITY_FIELDS = ("id", "email", "name")
_PAIRS_PER_SAMPLE = 1_000
# Profiles are small but explode into many blocking keys, so they need more tasks than their size suggests.
_PROFILES_PER_TASK = 50_000
_PROFILE_BYTES = 80
# A difference in log odds that the tie-breaker can never outweigh.
_TIE_TOLERANCE = 1e-9

Weights = list[list[float]]


def link_records(
    raw: DataFrame, stored: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return the best-matching stored ``employee_id`` for each ``row_no`` whose match meets ``min_probability``.

    ``same_id``, ``same_email`` and ``same_name`` flag which identity fields agree with the stored row. Employees
    who share a blocking key split the odds equally, and the lowest id is returned.
    """
    spark = raw.sparkSession
    record_count = raw.count()
    with overriding(
        spark, {"spark.sql.files.maxRecordsPerFile": str(_PROFILES_PER_TASK)}
    ):
        employees = snapshot(_build_profiles(stored), "profiles")
        records = _with_exact_match(
            _build_profiles(standardise(raw), "row_no"), employees
        )
    exact_pairs = records.frame.filter(F.isnotnull("employee"))
    exact_count = records.metrics["identified"]
    weights = _estimate_match_weights(exact_pairs, exact_count)
    # A random pair has low prior odds. An exact id and email match starts at even odds, so other fields can reject it.
    prior = math.log((exact_count + 1) / (record_count * employees.rows + 1))
    threshold = math.log(min_probability / (1 - min_probability))

    match_weight = _total_match_weight(weights, _comparison_levels())
    exact_matches = exact_pairs.select(
        "record.row_no", "record.identity", "employee.identity", match_weight
    )
    probabilistic_matches = _find_probabilistic_matches(
        records, employees, weights, prior, threshold
    )
    matches = exact_matches.union(probabilistic_matches).toDF(
        "row_no", "record", "employee", "log_odds"
    )

    flags = {
        f"same_{field}": F.col(f"record.{field}") == F.col(f"employee.{field}")
        for field in _IDENTITY_FIELDS
    }
    outputs = {
        "employee_id": F.col("employee.id"),
        "match_probability": 1 / (1 + F.exp(-F.col("log_odds"))),
        **flags,
    }
    best_match_aggs = (
        F.max_by(value, _rank("employee.id")).alias(name)
        for name, value in outputs.items()
    )
    return (
        matches.filter(F.col("log_odds") >= threshold)
        .groupBy("row_no")
        .agg(*best_match_aggs)
        .fillna(False)
    )


def _rank(id_col: str) -> Column:
    """Return ``log_odds`` plus a tiny offset hashed from the id, to break ties deterministically without a sort."""
    return F.col("log_odds") + F.hash(id_col) * 1e-19


def _build_profiles(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Reduce typed rows to their ``identity`` and hashed comparison fields, ignoring case, spacing and punctuation."""
    text_fields = ("first_name", "last_name", "address")
    normalised_cols = {
        name: F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")
        for name in text_fields
    }
    # Exports drop leading zeros and add ZIP+4 extensions.
    normalised_cols["zip_code"] = F.regexp_replace(
        fold("zip_code"), r"\A0+|-\d{4}\z", ""
    )
    normalised_cols["birth_date"] = F.col("birth_date").cast("string")
    normalised = df.withColumns(normalised_cols).withColumn(
        "last_name_sound", F.soundex("last_name")
    )
    identity = F.struct(
        F.col("employee_id").alias("id"),
        F.xxhash64(fold("email")).alias("email"),
        fingerprint(["first_name", "last_name"]).alias("name"),
    )
    hashes = (
        F.when(F.col(name) != "", F.xxhash64(name)).alias(name)
        for fields in COMPARISONS
        for name in fields
    )
    return normalised.select(*passthrough_cols, identity.alias("identity"), *hashes)


def _with_exact_match(records: DataFrame, employees: Snapshot) -> Snapshot:
    """Left-join each ``record`` to the ``employee`` with the same id and email, and assign it a ``profile_no``."""
    record_structs = records.select(
        "identity.id", "identity.email", F.struct("*").alias("record")
    )
    employee_structs = employees.select(
        "identity.id", "identity.email", F.struct("*").alias("employee")
    )
    pairs = lookup(
        record_structs, employee_structs, ["id", "email"], spread_by="record.row_no"
    )
    numbered = pairs.select(
        F.monotonically_increasing_id().alias("profile_no"), "record", "employee"
    )
    return snapshot(numbered, "identified", identified=F.count("employee"))


def _comparison_levels() -> list[Column]:
    """Return the level of each comparison between ``record`` and ``employee``, or null if the record has no value."""

    def agreement_level(fields: list[str]) -> Column:
        field_levels = (
            F.when(F.col(f"record.{name}") == F.col(f"employee.{name}"), level).when(
                F.isnotnull(f"record.{name}"), 0
            )
            for level, name in enumerate(fields, start=1)
        )
        return F.array_max(F.array(*field_levels))

    return [agreement_level(fields) for fields in COMPARISONS]


def _total_match_weight(weights: Weights, levels: list[Column]) -> Column:
    """Sum the match weights for the given comparison levels. A null level contributes zero."""
    return sum(
        F.coalesce(F.get(F.lit(by_level), level), F.lit(0))
        for by_level, level in zip(weights, levels)
    )


def _estimate_match_weights(exact_pairs: DataFrame, pair_count: int) -> Weights:
    """Return the match weight, log(m / u), for each comparison and level."""
    row_hash = F.xxhash64("record.row_no")
    window = Window.partitionBy(
        F.pmod(row_hash, F.lit(pair_count // _PAIRS_PER_SAMPLE + 1))
    ).orderBy(row_hash)
    random_pairs = exact_pairs.withColumn("employee", F.lag("employee").over(window))
    non_matches = random_pairs.filter(
        F.col("record.identity.id") != F.col("employee.identity.id")
    )
    # Keep weights monotonic: with few training pairs, closer agreement could otherwise get a lower weight.
    return [
        list(accumulate((math.log(m / u) for m, u in zip(m_probs, u_probs)), max))
        for m_probs, u_probs in zip(
            _estimate_level_probabilities(exact_pairs),
            _estimate_level_probabilities(non_matches),
        )
    ]


def _estimate_level_probabilities(pairs: DataFrame) -> list[list[float]]:
    """Return the probability of each level per comparison, with additive smoothing of 0.5 to avoid zeros."""
    smoothed_counts = (
        F.array(
            *(F.count_if(level_col == level) + 0.5 for level in range(len(fields) + 1))
        )
        for level_col, fields in zip(_comparison_levels(), COMPARISONS)
    )
    return [
        [count / sum(counts) for count in counts]
        for counts in pairs.agg(*smoothed_counts).first()
    ]


def _find_probabilistic_matches(
    records: Snapshot,
    employees: Snapshot,
    weights: Weights,
    prior: float,
    threshold: float,
) -> DataFrame:
    """Return ``row_no``, both identities and the log odds of each record's best match on a blocking key."""
    patterns = _levels_meeting_threshold(weights, threshold - prior)
    candidate_keys = _build_candidate_keys(
        records.frame, patterns, weights, prior, threshold
    )
    employee_keys = _with_blocking_keys(employees.frame, patterns).select(
        "key", "identity.id"
    )
    with _limit_profiles_per_task(
        candidate_keys.sparkSession, records.rows + employees.rows
    ):
        joined = lookup_aggregates(
            candidate_keys,
            employee_keys,
            ["key"],
            F.min("id").alias("id"),
            F.count("*").alias("holders"),
        )
        matched = joined.withColumn(
            "log_odds", F.col("log_odds") - F.log("holders")
        ).filter(F.col("log_odds") >= threshold)
        best_match_aggs = (
            F.max_by(name, _rank("id")).alias(name)
            for name in ("id", "key", "log_odds")
        )
        best_matches = snapshot(
            matched.groupBy("profile_no").agg(*best_match_aggs), "best-matches"
        )

    with_profiles = lookup(
        best_matches.frame,
        employees.select("identity.id", "*"),
        ["id"],
        spread_by="profile_no",
    )
    # The blocking key disambiguates employees with duplicate ids.
    has_key = F.exists(
        F.lit(patterns), lambda levels: _blocking_key(levels) == F.col("key")
    )
    resolved = with_profiles.filter(F.isnull("id") | has_key).select(
        "profile_no", "identity", "log_odds"
    )
    linked = records.frame.join(resolved.hint("merge"), "profile_no")
    return linked.select("record.row_no", "record.identity", "identity", "log_odds")


def _build_candidate_keys(
    records: DataFrame,
    patterns: list[list[int]],
    weights: Weights,
    prior: float,
    threshold: float,
) -> DataFrame:
    """Return ``profile_no``, ``key`` and ``log_odds`` for each agreement pattern that could be a record's best match.

    A candidate must meet the threshold and at least tie any exact match, so most exactly matched records have none.
    """
    exact_score = F.when(
        F.isnotnull("employee"),
        _total_match_weight(weights, _comparison_levels()) - _TIE_TOLERANCE,
    )
    profiles = records.select(
        "profile_no",
        "record.*",
        F.greatest(exact_score, F.lit(threshold)).alias("needed"),
    )
    # A comparison outside the pattern counts as a disagreement, unless the record has no value for it.
    levels = [
        F.when(F.coalesce(*fields).isNotNull(), F.col("levels")[i])
        for i, fields in enumerate(COMPARISONS)
    ]
    candidates = _with_blocking_keys(profiles, patterns).withColumn(
        "log_odds", _total_match_weight(weights, levels) + prior
    )
    return candidates.filter(F.col("log_odds") >= F.col("needed")).select(
        "profile_no", "key", "log_odds"
    )


def _limit_profiles_per_task(
    spark: SparkSession, profile_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions so that a task's blocking keys don't spill to disk."""
    num_partitions = str(
        max(get_shuffle_partitions(spark), profile_count // (2 * _PROFILES_PER_TASK))
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(_PROFILES_PER_TASK * _PROFILE_BYTES),
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return overriding(spark, overrides)


def _levels_meeting_threshold(weights: Weights, threshold: float) -> list[list[int]]:
    """List the agreement patterns whose total weight can meet the threshold. Full agreement is always included."""
    *partial, full = map(list, product(*(range(len(by_level)) for by_level in weights)))
    eligible = [
        levels
        for levels in partial
        if sum(max(w[level], 0) for w, level in zip(weights, levels)) >= threshold
    ]
    return [*eligible, full]


def _with_blocking_keys(profiles: DataFrame, patterns: list[list[int]]) -> DataFrame:
    """Explode each profile into one row per pattern (``levels``) it has values for, and add the blocking ``key``."""
    key_cols = {
        f"_agreeing_{i}": value
        for i, value in enumerate(_comparison_values(F.col("levels")))
    }
    exploded = profiles.withColumn("levels", F.explode(F.lit(patterns))).withColumns(
        key_cols
    )
    return exploded.dropna(subset=list(key_cols)).withColumn(
        "key", _blocking_key(F.col("levels"))
    )


def _comparison_values(levels: Column) -> list[Column]:
    """Return the field value that must agree at each comparison's level: 0 at level 0, and null if it is missing."""
    return [
        F.get(F.array(F.lit(0), *fields), levels[i])
        for i, fields in enumerate(COMPARISONS)
    ]


def _blocking_key(levels: Column) -> Column:
    return F.xxhash64(levels, *_comparison_values(levels))
