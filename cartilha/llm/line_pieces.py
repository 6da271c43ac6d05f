"""Edit similarity self-join on lines, using a pigeonhole filter to generate candidate pairs.

The longer line of a pair is split into `n` pieces, where `n` exceeds its edit budget `k`. Along the
line, track the number of pieces minus the number of edits so far. That difference rises from 0 to
at least `n - k`, by at most one per piece. Wherever it leaves a value for the last time, a piece
matches exactly, the next has at most one edit, and the next two have at most two. Neither side of
that piece has more edits than pieces, and relative to the middle of each line it is shifted by at
most `k / 2` characters. Pairs with `n - k` such pieces are the candidates, with no false negatives.

Lines are joined on their pieces. For a frequent piece, the join key also includes either half of
the next piece, since a single edit leaves one half intact. These keys still match by chance, so the
cost remains quadratic in the number of lines of similar length. The work is split into tiles of
bounded size, and each zone (position range) of a tile's lines gets its own tasks, which shard the
pieces by hash. A piece is packed into a long, so a few bitwise operations on the next two reject
nearly all false positives within the task. The remaining matches are counted per pair and verified.

A line is replicated to every tile that needs it. Tiles therefore run in batches (waves), each of
which releases its shuffle files before the next, keeping disk usage proportional to the input. The
driver plans each batch once and releases earlier plans so that they do not accumulate in memory.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.llm.batches import sizes_to_offsets
from cartilha.llm.expressions import bind
from cartilha.llm.staging import release_finished_plans, stored_steps
from cartilha.sources.scratch import Scratch

TILE_CHARS = 160_000_000
# Zones per tile, and the number of characters in a zone whose windows a single task sorts.
# The middle zones hold up to 20% more, and a sort that exceeds its memory spills to disk.
_ZONES, _TASK_CHARS = 8, 1_600_000
# A tile is verified in a square grid of cells, each holding at most this text weight per join side.
_FEWEST_CELLS, _CELL_WEIGHT = 2, 80_000_000
# Weight added to each line's length, because short lines have short pieces with many false positives.
_LINE_WEIGHT = 100
_BANDS_PER_DOUBLING = 4
# At one byte per character, this many fit into a long without using the sign bit.
_MAX_PIECE_CHARS = 7
# A batch covers this fraction of the total band weight, or more if cores would otherwise be idle.
_WAVE_SHARE, _TASKS_PER_CORE = 1 / 16, 3
# A slot is the set of tasks for one tile. Small tiles share slots: this many slots per this weight.
_SLOTS_PER_LOAD, _LOAD_WEIGHT = 4, 24_000_000
# Longer join keys pay off once a piece occurs this many times in a tile. Such pieces are identified
# from a sample, which affects only how a pair is found, never whether it is found.
_COMMON_COPIES = 400
_MOST_COMMON = 30_000
_SAMPLE_CHARS = 10_000_000
# Up to this length, two repetitive lines produce fewer matches than the steps needed to compare them.
_MAX_UNMERGED_LENGTH = 2048
_SPARK_CONF = {
    # Lets a join on part and key reuse rows partitioned by part alone, and likewise for cells.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Spark would infer a not-null filter on a pair's cell and evaluate it for every false positive.
    "spark.sql.constraintPropagation.enabled": "false",
    # Makes the joins of all shards and batches generate identical code, which is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each batch sets its own partitioning and join strategy. AQE would only replan after every stage.
    "spark.sql.adaptive.enabled": "false",
    # The driver retains a description of every executed plan.
    "spark.sql.ui.explainMode": "simple",
}
# Readers can only skip whole pages. Lines are stored both as text and packed, so file size matters.
_WRITE_OPTIONS = {"parquet.page.row.count.limit": "500", "compression": "zstd"}
_PIECE_CLASSES = 120
# A task processes its windows in sorted runs that share this many leading key bits.
_RUN_BITS = 5
_LINE_COLUMNS = "part", "node", "component", "length", "piece_chars"
# SQL for the bit mask of a piece, and for the bit width of its second half.
_MASK = "~shiftleft(-1L, piece_chars << 3)"
_HALF_BITS = "piece_chars >> 1 << 3"


class _TileBatch(NamedTuple):
    """A range of tile numbers, the grids of its bands, and the partitioning of its largest tile."""

    start: int
    end: int
    weight: float
    grids: list[dict[str, int]]
    cut_chars: float
    shares: int
    cells: int


def edit_budget(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the `length` of the longer one."""
    return F.floor(length * (1 - similarity) + 1e-6).cast("int")


def materialize_by_length(scratch: Scratch, lines: DataFrame) -> DataFrame:
    """Materialize `lines` packed and sorted by `length`, so each batch reads only the lengths it needs."""
    return scratch.keep(
        _with_length_and_packed(lines).sortWithinPartitions("length"), _WRITE_OPTIONS
    )


def find_candidate_pairs(
    lines: DataFrame,
    similarity: float,
    tile_chars: int = TILE_CHARS,
    verify: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return the `longer` and `shorter` node of every candidate pair from different components.

    `lines` must have a `node`, its current `component` and its `content`. Every batch scans it, so
    it should ideally come from `materialize_by_length`. `verify` is an optional predicate on both
    contents that filters the pairs within each task.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    spark = lines.sparkSession
    lines = _with_length_and_packed(lines).withColumn(
        "budget", edit_budget(F.col("length"), similarity)
    )
    with stored_steps(spark, _SPARK_CONF) as scratch:
        load_weight = min(tile_chars, _LOAD_WEIGHT)
        min_batch_weight = (
            _TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            * load_weight
            / _ZONES
        )
        bands = sorted(
            _plan_grids(_assign_length_bands(lines, similarity), tile_chars).collect()
        )
        if not bands:
            return Scratch(spark).keep(
                lines.selectExpr("node longer", "node shorter").limit(0)
            )
        rates = scratch.keep(_piece_rates(lines, bands))

        def find_batch_pairs(wave: _TileBatch) -> DataFrame:
            release_finished_plans(spark)
            slots = min(
                wave.end - wave.start,
                math.ceil(_SLOTS_PER_LOAD * wave.weight / load_weight),
            )
            cut, whole = _tiles(_assign_grids(lines, wave.grids), wave.start, wave.end)
            pairs = _filter_candidates(
                _count_piece_matches(cut, whole, rates, slots, wave), slots, wave.cells
            )
            if verify:
                other_index = F.explode(F.array(*map(F.lit, range(wave.cells))))
                for role, side, cell in (
                    ("longer", cut, _cell("hash(node)", "other", wave.cells)),
                    ("shorter", whole, _cell("other", "hash(node)", wave.cells)),
                ):
                    texts = side.withColumn("other", other_index).withColumn(
                        "cell", cell
                    )
                    texts = texts.selectExpr(
                        "cell", f"node AS {role}", f"content AS {role}_text"
                    )
                    texts = texts.repartitionById(slots * wave.cells**2, "cell")
                    pairs = pairs.join(texts.hint("shuffle_hash"), ["cell", role])
                pairs = pairs.filter(
                    verify(F.col("longer_text"), F.col("shorter_text"))
                )
            return pairs.select("longer", "shorter")

        return Scratch(spark).keep_all(
            map(find_batch_pairs, _plan_tile_batches(bands, min_batch_weight))
        )


def _with_length_and_packed(lines: DataFrame) -> DataFrame:
    if "packed" in lines.columns:
        return lines
    return lines.withColumn("length", F.length("content")).withColumn(
        "packed", _pack_content()
    )


def _assign_grids(lines: DataFrame, grids: list[dict[str, int]]) -> DataFrame:
    """Pair each line with the `grids` covering its length. Even the longest strings need only 125 bands."""
    grid_fields = (
        ", ".join(f"{value} AS {name}" for name, value in grid.items())
        for grid in grids
    )
    structs = ", ".join(f"struct({fields})" for fields in grid_fields)
    return (
        lines.filter(
            F.col("length").between(grids[0]["shortest"], grids[-1]["longest"])
        )
        .selectExpr("*", f"inline(array({structs}))")
        .filter("length >= shortest AND length <= longest")
        .withColumn("is_cut", F.expr("length >= shortest_cut"))
    )


def _piece_rates(lines: DataFrame, bands: list[Row]) -> DataFrame:
    """Estimate the `rate` of the most frequent pieces: occurrences per character split at that piece size."""
    chars_by_size = Counter()
    for band in bands:
        chars_by_size[band.piece_chars] += band.cut_chars
    fraction = _SAMPLE_CHARS / max(chars_by_size.total(), _SAMPLE_CHARS)
    sampled_chars = F.lit(
        [fraction * chars_by_size[size] for size in range(_MAX_PIECE_CHARS + 1)]
    )
    sample = lines.filter(F.pmod(F.xxhash64("node"), F.lit(2**32)) < fraction * 2**32)
    return (
        _assign_grids(sample, [band.asDict() for band in bands])
        .filter("is_cut")
        .withColumn(
            "at", F.expr("explode(sequence(0, length - piece_chars, piece_chars))")
        )
        .groupBy(F.expr(_piece_hash_sql(_eight_chars_at_sql("at"))).alias("piece"))
        .agg(
            F.count("*").alias("copies"),
            F.sum(1 / sampled_chars[F.col("piece_chars")]).alias("rate"),
        )
        .orderBy(F.desc("copies"), "piece")
        .limit(_MOST_COMMON)
    )


def _plan_tile_batches(bands: list[Row], min_weight: float) -> list[_TileBatch]:
    """Split the tiles into one or more contiguous batches of roughly equal weight."""
    tile_offsets = sizes_to_offsets([band.height * band.width for band in bands])
    work_offsets = sizes_to_offsets([band.height * band.weight for band in bands])
    batch_count = math.ceil(
        work_offsets[-1]
        / max(sum(band.weight for band in bands) * _WAVE_SHARE, min_weight)
    )
    boundaries = np.interp(
        np.linspace(0, work_offsets[-1], batch_count + 1), work_offsets, tile_offsets
    )
    boundaries = sorted(set(map(round, boundaries)))
    weights = np.diff(np.interp(boundaries, tile_offsets, work_offsets))

    def build_batch(span: tuple[int, int], weight: float) -> _TileBatch:
        overlap = slice(
            np.searchsorted(tile_offsets, span[0], "right") - 1,
            np.searchsorted(tile_offsets, span[1]),
        )
        batch_bands = bands[overlap]
        grids = [
            band.asDict() | {"first_tile": offset}
            for band, offset in zip(batch_bands, tile_offsets[overlap])
        ]
        cut_chars = max(band.cut_chars / band.height for band in batch_bands)
        shard_count = math.ceil(
            max(band.chars / band.width for band in batch_bands) / _ZONES / _TASK_CHARS
        )
        max_side_weight = max(
            cut_chars, *[band.weight / band.width for band in batch_bands]
        )
        cells_per_side = max(math.ceil(max_side_weight / _CELL_WEIGHT), _FEWEST_CELLS)
        return _TileBatch(*span, weight, grids, cut_chars, shard_count, cells_per_side)

    return list(map(build_batch, pairwise(boundaries), weights))


def _tiles(placed: DataFrame, start: int, end: int) -> tuple[DataFrame, DataFrame]:
    """Return the lines to split and the lines to search for tiles `start` to `end` (exclusive).

    Tiles are numbered by band, then in row-major order. The `tile` column is zero-based per batch.
    """
    low = f"greatest({start} - first_tile, 0)"
    high = f"least({end} - first_tile, height * width)"

    def replicate(rows: DataFrame, first: str, last: str, step: str) -> DataFrame:
        tile_numbers = F.expr(
            f"explode(if({first} <= {last}, sequence({first}, {last}, {step}), NULL))"
        )
        tile = F.expr(f"int(first_tile + number - {start})")
        return rows.withColumn("number", tile_numbers).withColumn("tile", tile)

    row = "pmod(xxhash64(node), height) * width"
    column = "pmod(xxhash64(node), width)"
    row_range = f"greatest({low}, {row})", f"least({high}, {row} + width) - 1", "1"
    column_range = f"{low} + pmod({column} - {low}, width)", f"{high} - 1", "width"
    return replicate(placed.filter("is_cut"), *row_range), replicate(
        placed, *column_range
    )


def _count_piece_matches(
    cut: DataFrame, whole: DataFrame, rates: DataFrame, slots: int, wave: _TileBatch
) -> DataFrame:
    """Count, per `part` and pair, the exact piece matches that are followed by nearly equal text."""
    join_condition = F.expr(
        "a.part = b.part AND a.key = b.key"
        f" AND {_within_one_edit_sql('a.next', 'b.next')}"
        " AND a.component != b.component"
        " AND (b.length < a.length OR (b.length = a.length AND a.node < b.node))"
        f" AND b.length >= a.length - a.budget AND {_within_reach_sql()}"
        # If the first half of the next piece matches, a match on the second would be double-counted.
        f" AND (b.key % 2 = 0 OR shiftright(a.next ^ b.next, {_HALF_BITS}) > 0)"
        f" AND int(a.next != b.next) + {_unmatched_characters_sql()} <= 2"
    )
    min_matches = "a.length DIV b.piece_chars - a.budget AS intact"

    def count_matches(pieces: DataFrame, windows: DataFrame) -> DataFrame:
        pieces = pieces.drop("piece_chars").alias("a").hint("shuffle_hash")
        matches = windows.alias("b").join(pieces, join_condition)
        matches = matches.selectExpr(
            "a.part", "a.node AS longer", "b.node AS shorter", min_matches
        )
        return matches.groupBy(*matches.columns).count()

    return reduce(
        DataFrame.union, starmap(count_matches, _shares(cut, whole, rates, slots, wave))
    )


def _shares(
    cut: DataFrame, whole: DataFrame, rates: DataFrame, slots: int, wave: _TileBatch
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the keyed pieces and windows of each hash shard. All shards reuse the same two shuffles."""
    frequent_pieces = rates.filter(F.col("rate") * wave.cut_chars >= _COMMON_COPIES)
    frequent_pieces = F.broadcast(
        frequent_pieces.select("piece", F.lit(True).alias("is_common"))
    )
    sides = _explode_pieces(cut, slots), _explode_windows(whole, slots)
    for shard in range(wave.shares):
        # Unlike a numeric literal, an array is not inlined into the generated code.
        shard_mask = ", ".join(
            str(bucket % wave.shares == shard) for bucket in range(_PIECE_CLASSES)
        )
        in_shard = F.expr(f"array({shard_mask})[piece % {_PIECE_CLASSES}]")
        pieces, windows = (side.filter(in_shard) for side in sides)
        if wave.grids[-1]["longest"] > _MAX_UNMERGED_LENGTH:
            pieces = _deduplicate_pieces(pieces)
        windows = _sort_for_join(windows, f"piece >> {31 - _RUN_BITS}")
        pieces, windows = (
            side.join(frequent_pieces, "piece", "left") for side in (pieces, windows)
        )
        yield _sort_for_join(_with_join_keys(pieces, "next"), "key"), _keyed_windows(
            windows
        )


def _sort_for_join(rows: DataFrame, sort_expr: str) -> DataFrame:
    """Sort one side of the join to improve CPU cache locality."""
    # Spark eliminates a sort below a join unless an operator in between might depend on the order.
    return rows.sortWithinPartitions(F.expr(sort_expr)).filter(
        F.spark_partition_id() >= 0
    )


def _filter_candidates(
    match_counts: DataFrame, slots: int, cells_per_side: int
) -> DataFrame:
    """Return the pairs in each `cell` that have enough matching pieces."""
    return (
        match_counts.withColumn("tile", F.expr(f"int(part DIV {_ZONES})"))
        .withColumn("cell", _cell("hash(longer)", "hash(shorter)", cells_per_side))
        .repartitionById(slots * cells_per_side**2, "cell")
        .groupBy("cell", "longer", "shorter", "intact")
        .agg(F.sum("count").alias("shared"))
        .filter("shared >= intact")
    )


def _cell(row: str, column: str, cells_per_side: int) -> Column:
    row, column = (f"pmod({expr}, {cells_per_side})" for expr in (row, column))
    return F.expr(f"(tile * {cells_per_side} + {row}) * {cells_per_side} + {column}")


def _within_reach_sql() -> str:
    """Return SQL that checks whether any piece from `a.first` to `a.last` can shift to `b.place`.

    Edits before a piece shift it relative to the start of the line, and edits after it relative to
    the end. Each side has at most as many edits as pieces, and the total is limited by the budget.
    """
    length_diff = "(a.length - b.length)"
    after_first, after_last = (
        f"a.length DIV piece_chars - 1 - a.{name}" for name in ("first", "last")
    )
    max_left = f"least(a.first, {after_first} + {length_diff}, (a.budget + {length_diff}) >> 1)"
    max_right = (
        f"least(a.last, {after_last} - {length_diff}, (a.budget - {length_diff}) >> 1)"
    )
    return f"b.place >= a.first * piece_chars - {max_left} AND b.place <= a.last * piece_chars + {max_right}"


def _within_one_edit_sql(piece: str, window: str) -> str:
    """Return SQL that is true whenever text starting with `window` has a prefix within one edit of `piece`.

    The bytes above the edit match directly. Those below it match either directly or with one
    operand shifted by a byte. `x ^ (x - 1)` masks the bits up to the lowest differing bit.
    """
    unshifted_diff = f"({piece} ^ {window})"
    diffs = (
        unshifted_diff,
        f"({piece} ^ ({window} >> 8))",
        f"(({piece} >> 8) ^ {window})",
    )
    diffs_with_sentinel = [f"({diff} | {2**61})" for diff in diffs]
    suffix_mask = " | ".join(f"({diff} ^ ({diff} - 1))" for diff in diffs_with_sentinel)
    return f"({unshifted_diff} >> 7) <= ({suffix_mask})"


def _unmatched_characters_sql() -> str:
    """Return SQL that counts the characters of `a.third` with no match within two positions in window `b`.

    If the texts are within two edits of each other, each such character accounts for one edit.
    """
    low_bits, high_bits = (
        int.from_bytes(byte * _MAX_PIECE_CHARS) for byte in (b"\x7f", b"\x80")
    )
    alignments = (
        "b.third",
        "(b.third << 8 | b.after >> 8)",
        "(b.third << 16 | b.after)",
        "(shiftleft(b.next, 8 * piece_chars - 8) | b.third >> 8)",
        "(shiftleft(b.next, 8 * piece_chars - 16) | b.third >> 16)",
    )
    # The sum carries into the high bit of every byte whose lower bits differ.
    mismatch_masks = [
        f"(((a.third ^ {alignment}) & {low_bits}) + {low_bits})"
        for alignment in alignments
    ]
    return f"bit_count({' & '.join(mismatch_masks)} & {high_bits} & {_MASK})"


def _assign_length_bands(lines: DataFrame, similarity: float) -> DataFrame:
    """Assign each line to its own length `band`, flagged `is_cut`, and to those of possible longer matches."""

    def to_band(length: Column) -> Column:
        return F.floor(F.log2(length) * _BANDS_PER_DOUBLING)

    length = F.col("length")
    max_match_length = F.ceil(length / similarity)
    return (
        lines.select("length", "budget")
        .withColumn(
            "band", F.explode(F.sequence(to_band(length), to_band(max_match_length)))
        )
        .withColumn("is_cut", F.col("band") == to_band(length))
    )


def _plan_grids(members: DataFrame, tile_chars: int) -> DataFrame:
    """Compute each band's tile grid, and piece and zone sizes valid for every line split in that band."""
    weight = f"bigint(length) + {_LINE_WEIGHT}"
    piece_size = f"least(length DIV (budget + 1), {_MAX_PIECE_CHARS})"
    grids = members.groupBy("band").agg(
        F.expr(f"int(min({piece_size}) FILTER (WHERE is_cut))").alias("piece_chars"),
        F.expr(f"ceil(max(length) / {_ZONES})").alias("zone_chars"),
        F.expr(f"ceil(sum({weight}) FILTER (WHERE is_cut) / {tile_chars})").alias(
            "height"
        ),
        F.expr(f"ceil(sum({weight}) / {tile_chars})").alias("width"),
        F.expr(f"sum({weight})").alias("weight"),
        F.expr("sum(length) FILTER (WHERE is_cut)").alias("cut_chars"),
        F.sum("length").alias("chars"),
        F.min("length").alias("shortest"),
        F.expr("min(length) FILTER (WHERE is_cut)").alias("shortest_cut"),
        F.max("length").alias("longest"),
    )
    return grids.filter("height > 0")


def _explode_pieces(lines: DataFrame, slots: int) -> DataFrame:
    """Emit each hashed `piece` with the following two (`next`, `third`), in every zone it can shift to."""
    piece_numbers = "sequence(int(low DIV piece_chars), int(high DIV piece_chars))"
    return (
        _assign_zones(lines, slots, reach="((budget + 1) >> 1)")
        .selectExpr("*", f"explode({piece_numbers}) AS number")
        .filter("number * piece_chars >= low")
        .selectExpr("*", "number * piece_chars - (low & -8) AS at")
        .selectExpr(
            *_LINE_COLUMNS,
            "budget",
            f"{_piece_hash_sql(_eight_chars_at_sql('at'))} AS piece",
            f"{_prefix_sql(_eight_chars_at_sql('at + piece_chars'))} AS next",
            f"{_prefix_sql(_eight_chars_at_sql('at + 2 * piece_chars'))} AS third",
            "number AS first",
            "number AS last",
        )
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a line's identical pieces into one row to avoid quadratic time on repetitive lines."""
    range_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    return pieces.groupBy(*pieces.drop("first", "last").columns).agg(*range_aggs)


def _explode_windows(lines: DataFrame, slots: int) -> DataFrame:
    """Emit the hashed `piece` at each `place` with the next two eight-character blocks (`near`, `far`)."""
    longs = [f"coalesce(packed[at + {i}], 0) AS long_{i}" for i in range(4)]
    blocks = [_splice_sql(f"long_{i}", f"long_{i + 1}", "shift") for i in range(3)]
    near, far = (_splice_sql(*pair, "piece_chars") for pair in pairwise(blocks))
    return (
        _assign_zones(lines, slots, reach="0")
        .selectExpr("*", "posexplode(sequence(low & -8, high, 8)) AS (at, start)")
        .selectExpr("*", *longs)
        .selectExpr("*", "explode(sequence(0, 7)) AS shift")
        .filter("(start | shift) >= low AND (start | shift) <= high")
        .selectExpr(
            *_LINE_COLUMNS,
            f"{_piece_hash_sql(blocks[0])} AS piece",
            f"{near} AS near",
            f"{far} AS far",
            "start | shift AS place",
        )
    )


def _keyed_windows(windows: DataFrame) -> DataFrame:
    """Add each window's next two pieces and the two characters `after` them, with one row per join `key`.

    An edit in the first half of the next piece shifts the second half by at most one character.
    """
    third_block = _splice_sql("near", "far", "piece_chars")
    trailing_block = _splice_sql(
        third_block, "shiftleft(far, piece_chars << 3)", "piece_chars"
    )
    windows = windows.selectExpr(
        "*",
        f"{_prefix_sql('near')} AS next",
        f"{_prefix_sql(third_block)} AS third",
        f"{trailing_block} >>> 48 AS after",
    )
    extended_next = "shiftrightunsigned(near, (piece_chars ^ 7) << 3)"
    return _with_join_keys(windows, "next", "next >> 8", extended_next)


def _eight_chars_at_sql(offset: str) -> str:
    """Return SQL for the eight characters of `packed` starting at character `offset`."""
    longs = (f"coalesce(packed[(({offset}) >> 3) + {i}], 0)" for i in range(2))
    return _splice_sql(*longs, f"(({offset}) & 7)")


def _splice_sql(block: str, next_block: str, offset: str) -> str:
    """Return SQL for the eight characters starting at `offset` (0 to 7) in two consecutive longs."""
    return f"(shiftleft({block}, {offset} << 3) | {_prefix_sql(next_block, offset)})"


def _prefix_sql(block: str, char_count: str = "piece_chars") -> str:
    """Return SQL for a prefix of up to seven characters. `^ 7` subtracts from 7 without an overflow check."""
    return f"shiftrightunsigned({block} >>> 8, ({char_count} ^ 7) << 3)"


def _piece_hash_sql(block: str) -> str:
    return f"(hash({_prefix_sql(block)}) >>> 1)"


def _with_join_keys(rows: DataFrame, *alignments: str) -> DataFrame:
    """Add a join `key` for the `piece`, or if it `is_common`, one per half of the `next` piece.

    The second half is the suffix of each of the `alignments`. Only second-half keys are odd. All
    keys of a piece share its leading bits.
    """
    half_hashes = [f"(hash(shiftright(next, {_HALF_BITS})) >>> 16) & -2"]
    half_hashes += [
        f"(hash(({expr}) | shiftleft(-1L, {_HALF_BITS})) >>> 16) | 1"
        for expr in alignments
    ]
    key_kinds = F.when(F.col("is_common"), F.lit([*range(len(half_hashes))])).otherwise(
        F.lit([-1])
    )
    cases = " ".join(
        f"WHEN {kind} THEN {half_hash}" for kind, half_hash in enumerate(half_hashes)
    )
    key = F.expr(f"(piece & -2) ^ CASE kind {cases} ELSE 0 END")
    return rows.withColumn("kind", F.explode(key_kinds)).withColumn("key", key)


def _assign_zones(lines: DataFrame, slots: int, reach: str) -> DataFrame:
    """Partition by tile and zone (`part`), keeping the slice of each line within `reach` of the zone.

    The slice covers the pieces starting from `low` to `high`: the `packed` longs they start in,
    plus three more. Zones are positioned relative to the middle of the line. From that origin, a
    piece shifts to either side by no more characters than there are pieces on that side.
    """
    start = f"(length DIV 2 + (zone - {_ZONES // 2}) * zone_chars)"
    end = f"({start} + zone_chars - 1)"
    low = f"{start} - least({reach}, (length - {start} + {reach}) DIV piece_chars)"
    high = f"{end} + least({reach}, ({end} + {reach}) DIV piece_chars)"
    return (
        lines.selectExpr("*", f"explode(sequence(0, {_ZONES - 1})) AS zone")
        .selectExpr(
            "*",
            f"tile * {_ZONES} + zone AS part",
            f"int(greatest({low}, 0)) AS low",
            f"int(least({high}, length - piece_chars)) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            # Non-nullable columns avoid a null check on every false positive.
            *[
                f"coalesce({name}, 0) AS {name}"
                for name in (*_LINE_COLUMNS, "budget", "low", "high")
            ],
            "slice(packed, (low >> 3) + 1, (high >> 3) - (low >> 3) + 4) AS packed",
        )
        .repartitionById(slots * _ZONES, "part")
    )


def _pack_content() -> Column:
    """Pack the content into longs of eight characters each, plus three longs of zero padding.

    Each character is represented by its last UTF-8 byte, which can only make lines more similar.
    """
    content = F.col("content").cast("binary")
    octets = F.decode(content, "ISO-8859-1")
    last_bytes = F.encode(
        F.regexp_replace(octets, r"[\x80-\xff](?=[\x80-\xbf])", ""), "ISO-8859-1"
    )
    last_bytes = F.when(
        F.octet_length("content") == F.col("length"), content
    ).otherwise(last_bytes)

    def pack(char_bytes: Column) -> Column:
        def read_long(start: Column) -> Column:
            return F.conv(F.hex(F.substring(char_bytes, start, 8)), 16, -10).cast(
                "bigint"
            )

        return F.transform(F.expr("sequence(1, length + 24, 8)"), read_long)

    return bind(F.concat(last_bytes, F.lit(bytes(31))), pack)
