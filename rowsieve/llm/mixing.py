"""Mix sources to target weights using balanced sampling.

A source with a sampling rate of 2.3 contributes each document twice, plus a third copy with probability 0.3. The cube
method samples the extra copies so that the source's word and document totals match their targets in each sample, not
just in expectation. It processes blocks of a source in parallel. Each block leaves two documents undecided, which are
merged into the blocks of the next level. The landing phase runs on the final block of each source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.cube import run_flight_phase, draw_balanced_sample
from rowsieve.operators.joins import lookup
from rowsieve.operators.ordering import with_position
from rowsieve.workspace import Snapshot, snapshot


@dataclass(frozen=True)
class MixPlan:
    """The number of copies of each document in a mix. Created by :func:`plan_mix`."""

    _sizes: Snapshot
    _sources: Snapshot
    _copies: Snapshot

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its sampled size (``taken``)."""
        with_copies = lookup(self._sizes.frame, self._copies, ["unit"], spread_by=None)
        with_copies = with_copies.select(
            "unit.*", "size", "copies", _stratum("unit.source")
        )
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        with_targets = lookup(
            with_copies, self._sources, ["stratum"], spread_by="doc_id"
        )
        return with_targets.select(
            "doc_id", "source", "size", "source_size", "target", "copies", sampled_size
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Replicate each row by its planned copy count, adding or overwriting a 1-based ``copy_no`` column."""
        rows = lookup(
            docs.select(F.struct("*").alias("row"), _sampling_unit(docs)),
            self._copies,
            ["unit"],
            spread_by=None,
        )
        exploded = rows.filter("copies > 0").select(
            "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
        )
        return exploded.select(
            F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
        ).select("row.*")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked = with_position(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    weight = F.array(*map(F.lit, pattern))[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_size: int = 1000,
) -> MixPlan:
    """Sample a copy count for each document so that sources contribute in proportion to their ``weight``.

    The budget is ``share`` times the total ``size``, which defaults to the word count but can be another column, such
    as a token count. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    to the other sources by weight. The result depends on the rows and the ``seed``, not on row order or partitioning.

    A null ``source`` is treated as a regular source, and a source without a weight contributes nothing. Null or empty
    text has size 0. Different texts are sampled separately even if their ids are null or equal. Rows with the same
    ``doc_id``, ``source`` and ``text`` (if present) all count towards the sizes and get the same copy count. Empty
    input produces an empty mix, and other columns are ignored.
    """
    if block_size < 4:
        raise ValueError(
            "A block must have room for the undecided documents of two others."
        )
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0))
    sizes = snapshot(
        docs.select(_sampling_unit(docs), size.cast("long").alias("size")), "sizes"
    )
    sources = _compute_source_targets(sizes.frame, weights, share, max_copies)

    units = (
        sizes.frame.groupBy("unit")
        .agg(F.sum("size").alias("size"))
        .select("*", _stratum("unit.source"))
    )
    unit_hash = F.xxhash64(F.lit(seed), "unit")
    num_blocks = F.ceil(F.col("rows") / block_size)
    undecided = lookup(units, sources, ["stratum"], spread_by="unit").select(
        "unit",
        "size",
        unit_hash.alias("draw"),
        F.floor("rate").alias("sure_copies"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
        F.pmod(unit_hash, num_blocks).alias("block"),
        num_blocks.alias("blocks"),
    )
    return MixPlan(
        sizes, sources, _sample_copy_counts(undecided, merged_blocks=block_size // 2)
    )


def _sampling_unit(docs: DataFrame) -> Column:
    content_hash = F.xxhash64("text" if "text" in docs.columns else F.lit("")).alias(
        "content"
    )
    # A struct join key is null-safe: structs match even when their fields are null.
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), content_hash
    ).alias("unit")


def _stratum(source_column: str) -> Column:
    return F.struct(F.col(source_column).alias("source")).alias("stratum")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> Snapshot:
    """Compute each source's ``target`` size and sampling ``rate`` (mean copies per document)."""
    totals = sizes.groupBy(_stratum("unit.source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weighted = totals.join(
        weights.groupBy(_stratum("source")).agg(F.max("weight").alias("weight")),
        "stratum",
        "left",
    )
    weighted = weighted.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    sources = snapshot(weighted, "sources", size=F.sum("source_size"))
    budget = share * (sources.metrics["size"] or 0)
    cap = F.col("source_size") * float(max_copies)

    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        num_capped, capped_size, uncapped_weight = sources.frame.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        size_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped

    target = F.least(F.col("weight") * size_per_weight, cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    targets = snapshot(
        sources.frame.withColumns({"target": target, "rate": rate}), "targets"
    )
    sources.discard()
    return targets


def _sample_copy_counts(undecided: DataFrame, merged_blocks: int) -> Snapshot:
    """Run the cube method level by level and return the number of ``copies`` of each ``unit``."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    next_blocks = {
        "block": F.floor(F.col("block") / merged_blocks),
        "blocks": F.ceil(F.col("blocks") / merged_blocks),
    }
    levels: list[Snapshot] = []
    while not levels or levels[-1].metrics["open"]:
        levels.append(
            snapshot(
                _run_level(undecided, len(levels)),
                "flights",
                open=F.count_if(is_undecided),
            )
        )
        undecided = levels[-1].frame.filter(is_undecided).withColumns(next_blocks)

    decided = reduce(
        DataFrame.union, (level.frame.filter(~is_undecided) for level in levels)
    )
    copies = snapshot(
        decided.select("unit", F.expr("sure_copies + bigint(chance) AS copies")),
        "copies",
    )
    for level in levels:
        level.discard()
    return copies


def _run_level(undecided: DataFrame, level: int) -> DataFrame:
    def sample_block(units: pa.Table) -> pa.Table:
        units = units.drop_columns("source").sort_by(
            [("size", "descending"), ("draw", "ascending")]
        )
        probabilities = units["chance"].to_numpy()
        sizes = units["size"].to_numpy()
        rng = np.random.default_rng([level, units["draw"][0].as_py() % 2**64])
        if units["blocks"][0].as_py() == 1:
            probabilities = draw_balanced_sample(probabilities, sizes, rng)
        # Defer block 0 to the last level so the landing phase can choose from documents of all sizes.
        elif units["block"][0].as_py() != 0:
            probabilities = run_flight_phase(probabilities, sizes, rng)
        return units.drop_columns("chance").append_column(
            "chance", pa.array(probabilities)
        )

    blocks = undecided.withColumn("source", F.col("unit.source")).groupBy(
        "source", "block"
    )
    return blocks.applyInArrow(sample_block, undecided.schema.toNullable())
