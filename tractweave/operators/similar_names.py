"""Fuzzy join that finds all name pairs within edit distance 2, using blocking with blocks of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import (
    broadcast_if_small,
    find_skewed_keys,
    evaluate_once,
    prevent_broadcast,
)
from tractweave.functions.polygons import let
from tractweave.operators.tabular import union_all

MAX_EDITS = 2
ROWS_PER_BLOCK = 512
ROWS_PER_SCAN = 65_536
NUM_NAME_SALTS = 16
_NUM_SEGMENTS = 10


def fuzzy_join_names(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    max_direct_rows: int = ROWS_PER_BLOCK,
    max_sketch_rows: int = ROWS_PER_SCAN,
) -> DataFrame:
    """Join rows in the same block whose ``name`` and ``other_name`` are within ``MAX_EDITS``, and add ``edits``.

    Blocks with up to ``max_direct_rows`` right-side rows are compared pairwise. Up to ``max_sketch_rows``,
    bit sketches first filter out pairs that cannot match. For larger blocks it is cheaper to shuffle
    hundreds of signatures per distinct name and join on those, as matching names always share one.
    Both inputs are read more than once, so they should already be materialized.
    """
    block, matches = list(block), []
    for max_rows, join_fn in (
        (max_direct_rows, _join_directly),
        (max_sketch_rows, _join_by_sketch),
    ):
        skewed_blocks = find_skewed_keys(right, block, max_rows)
        if skewed_blocks is None:
            return union_all([*matches, join_fn(left, right, block)])
        skewed_blocks = broadcast_if_small(skewed_blocks)
        matches.append(
            join_fn(
                *(
                    side.join(skewed_blocks, block, "left_anti")
                    for side in (left, right)
                ),
                block,
            )
        )
        left, right = (
            side.join(skewed_blocks, block, "left_semi") for side in (left, right)
        )
    return union_all([*matches, _join_by_signature(left, right, block)])


def _join_directly(left: DataFrame, right: DataFrame, block: list[str]) -> DataFrame:
    return _filter_by_edit_distance(left.join(right, block))


def _join_by_sketch(left: DataFrame, right: DataFrame, block: list[str]) -> DataFrame:
    """Join names, prefiltering candidates by the Hamming distance between their sketches.

    A substitution flips at most 2 bits of ``letters`` and 4 of ``pairs``. An insertion or deletion
    flips at most 1 and 3.
    """
    join_keys = [*block, "salt"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = evaluate_once(left, sketch=_name_sketch("name")).selectExpr(
        "*", f"pmod(hash(*), {NUM_NAME_SALTS}) AS salt"
    )
    right = evaluate_once(right, other_sketch=_name_sketch("other_name"))
    right = right.selectExpr("*", f"explode(sequence(0, {NUM_NAME_SALTS - 1})) AS salt")
    # The join is far more expensive than its input size suggests, so stop Spark from coalescing these partitions.
    pairs = left.repartition(num_partitions, *join_keys).join(
        prevent_broadcast(right.repartition(num_partitions, *join_keys)), join_keys
    )
    length_diff_sql = "abs(sketch.span - other_sketch.span)"
    candidates = pairs.filter(
        f"""bit_count(sketch.letters ^ other_sketch.letters) + {length_diff_sql} <= {2 * MAX_EDITS}
        AND bit_count(sketch.pairs ^ other_sketch.pairs) + {length_diff_sql} <= {4 * MAX_EDITS}"""
    )
    return _filter_by_edit_distance(candidates.drop("salt", "sketch", "other_sketch"))


def _name_sketch(column: str) -> Column:
    """Build a sketch from a name's length and 64-bit parity masks of its characters and bigrams."""

    def parity_mask(hash_sql: str) -> str:
        bits_sql = (
            f"transform(letters, (letter, i) -> shiftleft(1L, pmod({hash_sql}, 64)))"
        )
        return f"aggregate({bits_sql}, 0L, (bits, flip) -> bits ^ flip)"

    sketch_sql = f"""struct(
        size(letters) AS span,
        {parity_mask("ascii(letter)")} AS letters,
        {parity_mask("hash(letter, get(letters, i + 1))")} AS pairs)"""
    return F.expr(let("letters", f"split(concat(' ', {column}), '')", sketch_sql))


def _join_by_signature(
    left: DataFrame, right: DataFrame, block: list[str]
) -> DataFrame:
    probes = _signatures(left, block, "name", drift=1)
    index = _signatures(right, block, "other_name", drift=0)
    name_pairs = _filter_by_edit_distance(
        probes.join(prevent_broadcast(index), [*block, "signature"]).drop("signature")
    ).distinct()
    # Salt very common names to spread their rows across several tasks.
    join_keys = [*block, "other_name"]
    num_salts = F.expr(
        f"least(ceil(count(*) / {ROWS_PER_BLOCK}), {NUM_NAME_SALTS}) AS salts"
    )
    salt_counts = right.groupBy(*join_keys).agg(num_salts)
    left_matches = name_pairs.join(salt_counts, join_keys).join(left, [*block, "name"])
    left_matches = left_matches.selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    ).drop("salts")
    salted_right = (
        right.join(salt_counts, join_keys)
        .selectExpr("*", "pmod(hash(*), salts) AS salt")
        .drop("salts")
    )
    return (
        prevent_broadcast(left_matches)
        .join(salted_right, [*join_keys, "salt"])
        .drop("salt")
    )


def _filter_by_edit_distance(candidates: DataFrame) -> DataFrame:
    return evaluate_once(
        candidates, edits=F.levenshtein("name", "other_name", MAX_EDITS)
    ).filter("edits >= 0")


def _signatures(df: DataFrame, block: list[str], column: str, drift: int) -> DataFrame:
    """Hash each distinct name with every pair of its ``_NUM_SEGMENTS`` equal segments removed.

    Two edits affect at most two segments of the indexed name, and each changes the length of its
    segment by at most 1. The probe side tries every length change up to ``drift``, so one of its
    signatures omits exactly the edited segments.
    """

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * span div {_NUM_SEGMENTS})"

    prefix = f"left({column}, {segment_offset('i')})"
    middle = f"substring({column}, {segment_offset('i + 1')} + drift_i + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"substring({column}, {segment_offset('j + 1')} + drift_i + drift_j + 1)"
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.select(*block, column)
        .distinct()
        .repartition(num_partitions)
        .selectExpr("*", f"explode(sequence({-drift}, {drift})) AS drift_i")
        .selectExpr("*", f"explode(sequence({-drift}, {drift})) AS drift_j")
        .selectExpr("*", f"length({column}) - drift_i - drift_j AS span")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 2})) AS i")
        .selectExpr("*", f"explode(sequence(i + 1, {_NUM_SEGMENTS - 1})) AS j")
        .selectExpr(
            *block,
            column,
            f"xxhash64(span, i, j, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
