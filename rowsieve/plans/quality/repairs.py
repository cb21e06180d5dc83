"""Repairs for defects that have an unambiguous correction. Ambiguous values are left unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.employees.validation import EMAIL_PATTERN
from rowsieve.functions.parsing import parse_date
from rowsieve.functions.text import proper_case, text_after, is_full_match
from rowsieve.operators.changes import earliest_per_key
from rowsieve.operators.joins import lookup
from rowsieve.operators.reshape import unpivot_columns
from rowsieve.operators.similarity import find_similar_pairs
from rowsieve.workspace import snapshot

# When several domains match the end of an email, one must be this many times as frequent as all others combined.
DOMAIN_DOMINANCE_RATIO = 10
MAX_TYPO_EDITS = 2
# A suggested correction must be this many times as frequent as the typo and have this many characters per edit.
TYPO_FREQUENCY_RATIO = 20
CHARACTERS_PER_TYPO = 3


def repair_records(raw_df: DataFrame) -> DataFrame:
    """Return all raw records, with invalid emails and hire dates repaired where possible."""
    is_valid_email = is_full_match(F.col("email"), EMAIL_PATTERN)
    cleaned_email = F.regexp_replace("email", r"(?U)\A\s+|(?<!\s)\s++\z|(?<=@)@+", "")
    domain = F.lower(text_after("email", "@")).alias("domain")
    domain_counts_df = (
        raw_df.withColumn("email", cleaned_email)
        .filter(is_valid_email)
        .groupBy(domain)
        .count()
    )
    invalid_df = raw_df.filter(~is_valid_email | parse_date("hire_date").isNull())
    candidates_df = snapshot(
        invalid_df.select("row_no", cleaned_email.alias("email"), "hire_date"),
        "suspects",
    ).frame

    with_positions_df = candidates_df.join(
        _locate_missing_at_signs(candidates_df, domain_counts_df), "row_no", "left"
    )
    inferred_df = with_positions_df.withColumn(
        "email", F.coalesce(F.overlay("email", F.lit("@"), "at", 0), "email")
    )
    repairs_df = inferred_df.select(
        "row_no",
        F.when(is_valid_email, F.col("email")).alias("mended_email"),
        _parse_alternate_date_formats(F.col("hire_date"))
        .cast("string")
        .alias("mended_hire_date"),
    )
    repaired_cols = {
        name: F.coalesce(f"mended_{name}", name) for name in ("email", "hire_date")
    }
    return (
        lookup(raw_df, repairs_df, ["row_no"], spread_by=None)
        .withColumns(repaired_cols)
        .select(raw_df.columns)
    )


def _locate_missing_at_signs(df: DataFrame, domain_counts_df: DataFrame) -> DataFrame:
    """Infer the position ``at`` of each missing ``@`` from the only, or the dominant, matching domain suffix."""
    domains_snapshot = snapshot(
        domain_counts_df, "domains", longest=F.max(F.length("domain"))
    )
    email = F.col("email")
    positions = F.sequence(
        F.greatest(
            F.length(email) - (domains_snapshot.metrics["longest"] or 1) + 1, F.lit(2)
        ),
        F.length(email),
    )
    suffixes_df = (
        df.filter(~email.contains("@") & (F.length(email) > 1))
        .withColumn("at", F.explode(positions))
        # The local part can't end in a dot, which stops a subdomain from also matching its parent domain.
        .filter(F.substr(email, F.col("at") - 1, F.lit(1)) != ".")
        .select("row_no", "at", F.lower(F.substr(email, "at")).alias("domain"))
    )
    candidates_df = lookup(
        suffixes_df, domains_snapshot, ["domain"], spread_by="row_no", how="inner"
    )
    is_dominant = F.max("count") >= DOMAIN_DOMINANCE_RATIO * (
        F.sum("count") - F.max("count")
    )
    return candidates_df.groupBy("row_no").agg(
        F.when(is_dominant, F.max_by("at", "count")).alias("at")
    )


def _parse_alternate_date_formats(text: Column) -> Column:
    """Parse dates like ``20200131`` and, when unambiguous, ``31/01/2020`` or ``01/31/2020``."""

    def parse_with_pattern(pattern: str, replacement: str) -> Column:
        anchored_pattern = rf"\A *{pattern} *\z"
        return F.when(
            text.rlike(anchored_pattern),
            parse_date(F.regexp_replace(text, anchored_pattern, replacement)),
        )

    day_first, month_first = (
        parse_with_pattern(r"(\d\d?)/(\d\d?)/(\d{4})", replacement)
        for replacement in ("$3-$2-$1", "$3-$1-$2")
    )
    slash_date = F.when(day_first != month_first, None).otherwise(
        F.coalesce(day_first, month_first)
    )
    return F.coalesce(
        parse_with_pattern(r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"), slash_date
    )


def find_likely_typos(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair each rare standardised ``value`` with the closest, much more frequent ``suggestion`` in the same column."""
    counts_df = (
        unpivot_columns(raw_df, columns)
        .dropna()
        .groupBy("column_name", proper_case("value").alias("value"))
        .count()
    )
    # The key sorts by count first, so the rarer spelling is always the first of a pair.
    spellings_df = snapshot(
        counts_df.withColumn("key", F.struct("count", "column_name", "value")),
        "spellings",
    ).frame
    is_frequent = F.col("count") >= TYPO_FREQUENCY_RATIO
    pairs_df = find_similar_pairs(
        spellings_df,
        "key",
        ["column_name"],
        F.lower("value"),
        MAX_TYPO_EDITS,
        involving=is_frequent,
    )
    pairs_df = pairs_df.select(
        "id_a.column_name",
        "id_a.value",
        F.col("id_a.count").alias("records"),
        F.col("id_b.value").alias("suggestion"),
        F.col("id_b.count").alias("suggestion_records"),
        "edits",
    )
    meets_frequency_ratio = F.col("records") * TYPO_FREQUENCY_RATIO <= F.col(
        "suggestion_records"
    )
    meets_min_length = F.col("edits") * CHARACTERS_PER_TYPO <= F.length("suggestion")
    candidates_df = pairs_df.filter(
        meets_frequency_ratio & meets_min_length
    ).withColumn("_rarity", -F.col("suggestion_records"))
    return earliest_per_key(
        candidates_df, ["column_name", "value"], ["edits", "_rarity", "suggestion"]
    ).drop("_rarity")
