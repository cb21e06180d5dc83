"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

When a string is split into segments, ``k`` edits change at most ``k`` of them. Each combination of unedited segments
is a signature, and only strings that share one are compared, with no false negatives. With ``k + 1`` segments this is
Pass-Join (Li et al., VLDB 2011).

More segments produce more signatures, but each covers more of the string and is more selective. Each block uses just
enough segments to avoid skewed signature buckets, so the cost scales with the number of rows and matches rather than
quadratically with block size.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup
from rowsieve.settings import get_shuffle_partitions
from rowsieve.workspace import discarding_snapshots, snapshot

DEFAULT_SKEW_THRESHOLD = 16
ROWS_PER_TILE = 500
_MAX_TO_TYPICAL_BUCKET_RATIO = 100


def find_similar_pairs(
    df: DataFrame,
    key: str,
    blocking_keys: Sequence[str],
    text: Column,
    max_edits: int,
    skew_threshold: int = DEFAULT_SKEW_THRESHOLD,
    rows_per_tile: int = ROWS_PER_TILE,
    involving: Column | None = None,
) -> DataFrame:
    """Return ``id_a < id_b`` and ``edits`` for row pairs with equal ``blocking_keys`` and texts within ``max_edits``.

    ``key`` must be unique. Rows with a null blocking key or text never match. If ``involving`` is given, two texts are
    only compared if a row with either text satisfies it. ``skew_threshold`` and ``rows_per_tile`` only affect speed.
    """
    is_target = F.lit(True) if involving is None else involving.eqNullSafe(True)
    records_df = df.dropna(subset=list(blocking_keys)).select(
        F.col(key), F.struct(*blocking_keys), text, is_target
    )
    records_df = records_df.toDF("id", "block", "text", "wanted").dropna()
    with discarding_snapshots() as retain:
        multi_row_blocks_df = (
            records_df.groupBy("block")
            .count()
            .filter(F.col("count") > 1)
            .select("block")
        )
        candidates_df = lookup(
            records_df, multi_row_blocks_df, ["block"], spread_by="id", how="left_semi"
        )
        distinct_df = candidates_df.groupBy("block", "text").agg(
            F.min("id").alias("spelling"),
            F.count("*").alias("copies"),
            F.ceil(F.count("*") / rows_per_tile).alias("tiles"),
            F.bool_or("wanted").alias("wanted"),
        )
        strings_df = retain(snapshot(distinct_df, "spellings")).frame
    duplicated_df = strings_df.filter(F.col("copies") > 1)
    singletons_df = strings_df.filter(F.col("copies") == 1)

    matches_df = duplicated_df.filter("wanted").select(
        "spelling", "tiles", "spelling", "tiles", F.lit(0)
    )
    for subset_df, num_segments in _split_by_segment_count(
        strings_df, max_edits, skew_threshold
    ):
        matches_df = matches_df.union(
            _match_similar_strings(
                subset_df, subset_df.filter("wanted"), num_segments, max_edits
            )
        )
        if involving is not None:
            matches_df = matches_df.union(
                _match_similar_strings(
                    subset_df.filter("wanted"),
                    subset_df.filter("NOT wanted"),
                    num_segments,
                    max_edits,
                )
            )
    duplicate_rows_df = lookup(
        records_df.drop("wanted"),
        duplicated_df,
        ["block", "text"],
        spread_by="id",
        how="inner",
    )
    members_df = duplicate_rows_df.unionByName(
        singletons_df.withColumn("id", F.col("spelling"))
    )
    return _expand_to_row_pairs(
        matches_df.toDF("a", "tiles_a", "b", "tiles_b", "edits"), members_df
    )


def _split_by_segment_count(
    strings_df: DataFrame, max_edits: int, skew_threshold: int
) -> Iterator[tuple[DataFrame, int]]:
    """Group blocks by the segment count that keeps their typical and largest signature buckets within the skew limits.

    Strings already split into single characters are ignored, since those that share a signature are true matches.
    """
    num_segments = max_edits + 1
    while True:
        signatures_df = _with_signatures(
            strings_df.filter(F.length("text") > num_segments),
            num_segments,
            max_edits,
            length_changes=[0],
        )
        bucket_size = F.col("count").cast("double")
        skew = F.greatest(
            F.sum(bucket_size * bucket_size) / F.sum(bucket_size),
            F.max(bucket_size) / _MAX_TO_TYPICAL_BUCKET_RATIO,
        )
        block_skew_df = (
            signatures_df.groupBy("block", "signature")
            .count()
            .groupBy("block")
            .agg(skew.alias("crowd"))
        )
        skewed_blocks = snapshot(
            block_skew_df.filter(F.col("crowd") > skew_threshold), "crowded-blocks"
        )
        if not skewed_blocks.rows:
            skewed_blocks.discard()
            yield strings_df, num_segments
            return
        yield lookup(
            strings_df, skewed_blocks, ["block"], spread_by="spelling", how="left_anti"
        ), num_segments
        remaining = snapshot(
            lookup(
                strings_df,
                skewed_blocks,
                ["block"],
                spread_by="spelling",
                how="left_semi",
            ),
            "spellings",
        )
        # Repartition even a small input, because these rows are about to be exploded.
        strings_df = remaining.frame.repartition(
            get_shuffle_partitions(strings_df.sparkSession), "spelling"
        )
        num_segments += (num_segments + 1) // 2


def _with_signatures(
    strings_df: DataFrame,
    num_segments: int,
    max_edits: int,
    length_changes: Sequence[int],
) -> DataFrame:
    """Explode each string into every ``signature`` it could share with a similar string of equal or shorter length.

    A probe specifies the edited segments and the shift after each one when their lengths change by any of
    ``length_changes``. With no length change allowed, the result is the string's own signatures.
    """
    probes_sql = ", ".join(
        f"array({', '.join(map(str, probe))})"
        for probe in _generate_probes(num_segments, max_edits, length_changes)
    )
    probe_df = strings_df.withColumn("probe", F.explode(F.expr(f"array({probes_sql})")))
    length_diff, *probe_fields = (
        F.col("probe")[index] for index in range(1 + 2 * max_edits)
    )
    edited_segments = probe_fields[:max_edits]
    shifts = probe_fields[max_edits:]
    length = F.length("text") - length_diff

    def get_segment_start(segment: Column) -> Column:
        return (length * segment / num_segments).cast("int")

    starts = [
        F.lit(0),
        *(get_segment_start(segment + 1) for segment in edited_segments),
    ]
    ends = [*map(get_segment_start, edited_segments), length]
    unedited_spans = (
        F.substr("text", start + shift + 1, end - start)
        for start, end, shift in zip(starts, ends, [0, *shifts])
    )
    return probe_df.withColumn(
        "signature", F.xxhash64("block", length, *edited_segments, *unedited_spans)
    ).drop("probe")


def _generate_probes(
    num_segments: int, max_edits: int, length_changes: Sequence[int]
) -> list[tuple[int, ...]]:
    """Return probes as tuples of the total length change, the edited segment indexes and the shift after each.

    Multiple edits to one segment need no separate probes: those for edits to it and its neighbours cover them.
    """
    probes = set()
    for edited_segments in combinations(range(num_segments), max_edits):
        next_is_unedited = [
            segment + 1 not in (*edited_segments, num_segments)
            for segment in edited_segments
        ]
        for changes in product(length_changes, repeat=max_edits):
            shifts = (
                shift if needs_shift else 0
                for shift, needs_shift in zip(accumulate(changes), next_is_unedited)
            )
            if sum(changes) >= 0:
                probes.add((sum(changes), *edited_segments, *shifts))
    return sorted(probes)


def _match_similar_strings(
    longer_df: DataFrame, shorter_df: DataFrame, num_segments: int, max_edits: int
) -> DataFrame:
    """Return the ids, tile counts and edit distance of each (longer, shorter) string pair within ``max_edits``."""
    probe_df = _with_signatures(
        longer_df, num_segments, max_edits, length_changes=[-1, 0, 1]
    ).alias("probing")
    index_df = _with_signatures(
        shorter_df, num_segments, max_edits, length_changes=[0]
    ).alias("own")
    # Equal-length strings match in both directions; keep only one.
    probe_rank, index_rank = (
        F.struct(F.length(f"{side}.text"), f"{side}.spelling")
        for side in ("probing", "own")
    )
    candidates_df = probe_df.join(
        index_df.hint("merge"), ["signature", "block"]
    ).filter(probe_rank > index_rank)
    edit_distance = F.levenshtein("probing.text", "own.text", max_edits)
    matches_df = candidates_df.filter(edit_distance >= 0)
    return matches_df.select(
        "probing.spelling", "probing.tiles", "own.spelling", "own.tiles", edit_distance
    ).distinct()


def _expand_to_row_pairs(matches_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand string matches to row pairs, salting by tile to distribute heavily duplicated strings across tasks."""
    tiled_df = members_df.select("spelling", F.pmod(F.xxhash64("id"), "tiles"), "id")

    def explode_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        )

    left_expanded_df = explode_tiles(matches_df, "a").join(
        tiled_df.toDF("a", "tile", "row_a"), ["a", "tile"]
    )
    # The final join fans out, so repartition explicitly to keep a small input from being coalesced into a few tasks.
    repartitioned_df = explode_tiles(left_expanded_df, "b").repartition(
        get_shuffle_partitions(matches_df.sparkSession), "b", "tile"
    )
    pairs_df = repartitioned_df.join(tiled_df.toDF("b", "tile", "row_b"), ["b", "tile"])
    unique_pairs_df = pairs_df.filter(
        (F.col("a") != F.col("b")) | (F.col("row_a") < F.col("row_b"))
    )
    return unique_pairs_df.select(
        F.least("row_a", "row_b").alias("id_a"),
        F.greatest("row_a", "row_b").alias("id_b"),
        "edits",
    )
