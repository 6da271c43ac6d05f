"""Removing lines that repeat across a corpus, exactly or nearly. Only built-in functions are used.

A line is normalised to its lower-case words and fingerprinted by a 64-bit SimHash of four blocks.
The projection is sparse: each distinct word votes, by its length, on the bits of one block only.
Replacing a word can thus disturb two blocks at most, however short the line is, and in a long
line the majority outvotes further changes. By the pigeonhole principle, fingerprints that differ
in up to two blocks agree on one of the six pairs of blocks, so lines are joined on those pairs.
Candidates are verified by edit distance, and verified links are closed into groups.

That joins the closest copies cheaply, but similar lines can differ in more blocks. All remaining
links between groups come from `line_pieces`, so the groups are those of comparing all pairs.
"""

import math
import re
import string
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.buckets import find_verified_components, find_shared_buckets
from cartilha.llm.expressions import bind, document_key, key_by_document, drop_first
from cartilha.llm.line_pieces import (
    find_candidate_pairs,
    edit_budget,
    materialize_by_length,
)
from cartilha.llm.staging import stored_steps
from cartilha.operators.components import connected_components
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import Scratch, materialize

SIMILARITY = 0.85
BLOCKS, BLOCK_BITS = 4, 16
# Blocks that hold next to nothing of their lines agree by chance, so they are not joined on.
# Such lines meet their near copies through `candidate_pairs`.
MIN_KEY_LETTERS = 12
TILE_LINES = 500
# A class of listed characters is several times faster to scan for than one of Unicode categories.
_SEPARATORS = re.escape(string.punctuation + "\t\v\f\r\xa0¡«»¿") + "\u2000-\u206f"
# Two blocks share a long. No string has 2^31 bytes, so their counters never run together.
_COUNTER_BITS = 31
_CHUNK_WORDS, _CHUNK_EDITS = 48, 60
# Up to this length, comparing two lines costs less than trying the shortcuts.
_SHORT_LINE_CHARS = 200
_LINE_KEY = ["digest", "simhash"]


def drop_repeated_lines(
    documents: DataFrame, similarity: float = SIMILARITY
) -> DataFrame:
    """The rows without their `repeated_lines`. A row that loses all its words goes.

    `n_chars`, if there is such a column, is set to the new length where the text changed.
    """
    rows = _with_deduplicated_text(documents, similarity)
    changed = F.col("removed_lines").isNotNull()
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    has_words = F.col("text").rlike(f"[^\\n {_SEPARATORS}]")
    return rows.filter(~changed | has_words).select(row.alias("row")).select("row.*")


def deduplicate_lines(
    documents: DataFrame, similarity: float = SIMILARITY
) -> DataFrame:
    """For every row: `doc_id`, the `text` that is left, and the numbers of the `removed_lines`.

    See `repeated_lines`. A null text stays null, and one that loses every line becomes empty.
    """
    removed = F.coalesce("removed_lines", F.array()).alias("removed_lines")
    return _with_deduplicated_text(documents, similarity).select(
        "row.doc_id", "text", removed
    )


def find_repeated_lines(
    documents: DataFrame, similarity: float = SIMILARITY, tile_lines: int = TILE_LINES
) -> DataFrame:
    """The `document` and `line` number, from 0, of all but the first occurrence in each group.

    Any two lines are linked if their edit distance is at most `1 - similarity` of the longer
    one. The first occurrence is that with the lowest `doc_id`, null first, and then the lowest
    line number. Lines without a word are layout and always stay. Rows with the same id and text
    are one document and fare alike; different texts under one id are ordered by their hashes.

    A line may be in any share of the documents: equal lines are combined before the search, and
    the `lookup` that takes the verdicts back to the occurrences splits hot keys.
    """
    with stored_steps(documents.sparkSession) as scratch:
        occurrences = scratch.keep(fingerprint_lines(documents))
        first = F.min(F.struct("document", "line")).alias("first")
        distinct = occurrences.groupBy(*_LINE_KEY, "letters").agg(
            first, F.count("*").alias("copies")
        )
        distinct = scratch.keep(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )

        components = _cluster_similar_lines(
            scratch, documents, distinct, similarity, tile_lines
        )
        grouped = lookup(distinct, components, ["node"])
        grouped = grouped.filter("copies > 1 OR component IS NOT NULL")
        grouped = grouped.withColumn("component", F.coalesce("component", "node"))
        keepers = grouped.groupBy("component").agg(F.min("first").alias("keeper"))
        keepers = lookup(grouped, keepers, ["component"]).select(*_LINE_KEY, "keeper")
        repeats = lookup(occurrences, keepers, _LINE_KEY, "inner")
        surplus = repeats.filter(F.struct("document", "line") != F.col("keeper"))
        return materialize(surplus.select("document", "line"))


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """The `digest`, `simhash` and `letters` per block of each `line` with a word.

    Votes are added up before the shuffle, which carries one row of counters per line and no text.
    All three depend on the normalised words alone, and a word weighs alike in lines of any length.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        document_key().alias("key"),
        "text",
    ).select("row", "key.*", "text")
    place = [*rows.drop("text").columns, "line"]
    lines = rows.select(
        "*", F.posexplode(_split_lines("text")).alias("line", "content")
    )
    lines = lines.select(*place, _split_words("content").alias("words"))
    lines = lines.withColumn("digest", F.xxhash64("words"))
    words = lines.withColumn("word", F.explode(F.array_distinct("words")))
    words = words.withColumn("hash", F.xxhash64("word"))
    words = words.withColumn(
        "block", F.expr(f"int((hash >> {BLOCK_BITS}) & {BLOCKS - 1})")
    )
    vote = f"bigint(octet_length(word)) << (block % 2 * {_COUNTER_BITS})"
    packs = range(BLOCKS // 2)
    words = words.withColumns(
        {
            f"vote_{pack}": F.expr(f"if(block DIV 2 = {pack}, {vote}, 0)")
            for pack in packs
        }
    )

    sums = {f"ayes_{bit}": f"((hash >> {bit}) & 1)" for bit in range(BLOCK_BITS)} | {
        "letters": "1"
    }
    counted = words.groupBy(*place, "digest").agg(
        *[
            F.expr(f"coalesce(sum({counts} * vote_{pack}), 0)").alias(f"{name}_{pack}")
            for name, counts in sums.items()
            for pack in packs
        ]
    )
    document = F.struct("doc_id", "text_hash").alias("document")
    letters = F.array(
        *[F.expr(_counter_sql("letters", block)) for block in range(BLOCKS)]
    )
    return counted.select(
        document,
        "line",
        "digest",
        _simhash_from_counters().alias("simhash"),
        letters.alias("letters"),
    )


def block_keys() -> Column:
    """The buckets of a fingerprinted line by pair of blocks; null where it has too few letters."""
    return F.array(
        *[
            F.when(
                F.expr(" + ".join(f"letters[{block}]" for block in pair))
                >= MIN_KEY_LETTERS,
                F.xxhash64(
                    F.lit(number), F.col("simhash").bitwiseAND(_block_mask(*pair))
                ),
            )
            for number, pair in enumerate(combinations(range(BLOCKS), 2))
        ]
    )


def are_similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether two normalised lines are within `1 - similarity` of the longer one in edits.

    The answer is exact, but the quadratic comparison is the last resort. The words that both lines
    begin and end with do not change the distance, and cheap upper bounds on the distance of
    what is left settle most pairs.
    """

    def trimmed_and_reversed(pair: Column) -> Column:
        same = F.zip_with(pair[0], pair[1], lambda x, y: x.eqNullSafe(y))
        shared = (F.array_position(F.array_append(same, False), False) - 1).cast("int")
        return bind(
            shared,
            lambda count: F.transform(
                pair, lambda it: F.reverse(drop_first(it, count))
            ),
        )

    def within(budget: Column) -> Column:
        def close(middles: Column) -> Column:
            x, y = (F.concat_ws(" ", middles[side], F.lit("")) for side in range(2))
            return (
                (F.greatest(F.length(x), F.length(y)) <= budget)
                | (
                    F.length(x) + F.length(y) - 2 * _common_subsequence_length(middles)
                    <= budget
                )
                | (_chunked_distance(middles) <= budget)
                | (F.call_function("levenshtein", x, y, budget) >= 0)
            )

        pair = F.array(F.split(a, " "), F.split(b, " "))
        middles = bind(bind(pair, trimmed_and_reversed), trimmed_and_reversed)
        return (F.abs(F.length(a) - F.length(b)) <= budget) & bind(middles, close)

    longer = F.greatest(F.length(a), F.length(b))
    return bind(edit_budget(longer, similarity), within)


def is_link(longer: Column, shorter: Column, similarity: float) -> Column:
    """`are_similar` for candidates by pieces, of which short ones mostly met by chance.

    No upper bound settles such a pair, whereas the comparison stops once the budget is spent.
    """
    budget = edit_budget(F.length(longer), similarity)
    compared = F.call_function("levenshtein", longer, shorter, budget) >= 0
    is_short = F.length(longer) <= _SHORT_LINE_CHARS
    return F.when(is_short, compared).otherwise(
        are_similar(longer, shorter, similarity)
    )


def _common_subsequence_length(pair: Column) -> Column:
    """The length, with a space after each word, of some common subsequence of two lists of words.

    Together with its successor, a word is nearly always unique in its line. Those that both lists
    have, and have at the same rank among such words, come in the same order in both.
    """

    def with_successors(words: Column) -> Column:
        return F.zip_with(
            words, drop_first(words, 1), lambda x, y: F.concat_ws(" ", x, y, F.lit(""))
        )

    def agreeing(lists: Column) -> Column:
        x = F.array_intersect(lists[0], lists[1])
        y = F.array_intersect(lists[1], lists[0])
        return F.array_compact(F.zip_with(x, y, lambda a, b: F.when(a == b, a)))

    def own_length(words: Column, following: Column) -> Column:
        overlaps = following.startswith(F.substring_index(words, " ", -2))
        return F.when(overlaps, F.instr(words, " ")).otherwise(F.length(words))

    common = bind(F.transform(pair, with_successors), agreeing)
    lengths = bind(common, lambda it: F.zip_with(it, drop_first(it, 1), own_length))
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def _chunked_distance(pair: Column) -> Column:
    """The edits needed if both lists of words are cut into as many chunks, each to match its own.

    This takes linear time, and serves long lines that repeat their words. Short ones give infinity.
    """

    def summed(chunks: Column) -> Column:
        def chunk(words: Column, number: Column) -> Column:
            start, end = (
                F.floor(it / chunks * F.size(words)) for it in (number, number + 1)
            )
            return F.concat_ws(" ", F.slice(words, start + 1, end - start), F.lit(""))

        def add(total: Column, number: Column) -> Column:
            edits = F.levenshtein(
                chunk(pair[0], number), chunk(pair[1], number), _CHUNK_EDITS
            )
            rewritten = F.greatest(
                *[F.length(chunk(pair[side], number)) for side in range(2)]
            )
            return total + bind(
                edits, lambda it: F.when(it >= 0, it).otherwise(rewritten)
            )

        total = F.aggregate(F.sequence(F.lit(0), chunks - 1), F.lit(0.0), add)
        return F.when(chunks > 2, total).otherwise(math.inf)

    return bind(F.ceil(F.size(pair[0]) / _CHUNK_WORDS), summed)


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _split_words(line: Column | str) -> Column:
    spaced = F.regexp_replace(F.lower(line), f"[{_SEPARATORS}]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def _block_mask(*blocks: int) -> int:
    """The bits of `blocks` as a signed long."""
    bits = sum((2**BLOCK_BITS - 1) << block * BLOCK_BITS for block in blocks)
    return int.from_bytes(bits.to_bytes(8), signed=True)


def _simhash_from_counters() -> Column:
    """The fingerprint from the counters, deciding one bit of two blocks at a time.

    Each counter is topped up so that its highest bit is set if it holds over half of its block's
    letters. A shift then moves those bits from the counters' spacing to the blocks'.
    """
    top = _COUNTER_BITS - 1
    both = 1 + 2**_COUNTER_BITS

    def two_blocks(pack: int) -> str:
        top_up = f"~(letters_{pack} >> 1) & {(2**top - 1) * both}"
        won = " | ".join(
            f"(((ayes_{bit}_{pack} + ({top_up})) >> {top} & {both}) << {bit})"
            for bit in range(BLOCK_BITS)
        )
        lower = f"({won}) & {_block_mask(0)}"
        upper = f"(({won}) >> {_COUNTER_BITS}) << {BLOCK_BITS}"
        return f"((({lower}) | ({upper})) << {2 * pack * BLOCK_BITS})"

    return F.expr(" | ".join(map(two_blocks, range(BLOCKS // 2))))


def _counter_sql(name: str, block: int) -> str:
    return f"(({name}_{block // 2} >> {block % 2 * _COUNTER_BITS}) & {2**_COUNTER_BITS - 1})"


def _cluster_similar_lines(
    scratch: Scratch,
    documents: DataFrame,
    distinct: DataFrame,
    similarity: float,
    tile_lines: int,
) -> DataFrame:
    """The `component` of every `node` that is similar to another."""
    with Scratch(documents.sparkSession) as steps:
        contents = steps.keep(
            _fetch_line_contents(documents, distinct), {"compression": "zstd"}
        )
        with Scratch(documents.sparkSession) as tiles:
            groups = scratch.keep(
                _cluster_by_fingerprint(
                    tiles, contents, distinct, similarity, tile_lines
                )
            )
        lines = lookup(contents, groups, ["node"])
        lines = lines.withColumn("component", F.coalesce("component", "node"))
        lines = materialize_by_length(scratch, lines)
    links = find_candidate_pairs(
        lines, similarity, verify=partial(is_link, similarity=similarity)
    )
    return connected_components(groups.union(links))


def _cluster_by_fingerprint(
    scratch: Scratch,
    contents: DataFrame,
    distinct: DataFrame,
    similarity: float,
    tile_lines: int,
) -> DataFrame:
    """The groups that the fingerprints lead to, whose inner pairs need not be listed again."""
    members = filter_not_null(
        distinct.select("node", F.explode(block_keys()).alias("bucket")), "bucket"
    )
    shared = scratch.keep(find_shared_buckets(members)).withColumn("weight", F.lit(1))
    contents = scratch.keep(contents.join(shared, "node", "left_semi"))

    def verify(tiles: DataFrame) -> DataFrame:
        filled = scratch.keep(lookup(tiles, contents, ["node"], "inner"))
        meets = F.expr(
            "a.tile = b.tile AND a.component != b.component AND (NOT b.stray OR a.node < b.node)"
        )
        linked = meets & are_similar(F.col("a.content"), F.col("b.content"), similarity)
        links = (
            filled.filter("is_row")
            .alias("a")
            .join(filled.filter("is_column").alias("b"), linked)
        )
        return links.select("a.component", "b.component")

    return find_verified_components(shared, verify, tile_lines)


def _fetch_line_contents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The normalised `content` of each wanted `node`, from its first occurrence."""
    places = F.collect_list(F.struct("node", "first.line")).alias("places")
    per_document = wanted.groupBy(F.col("first.document").alias("document")).agg(places)
    texts = documents.select(document_key().alias("document"), "text")
    texts = texts.join(per_document, "document")

    def pick(lines: Column) -> Column:
        def content(place: Column) -> Column:
            normalised = F.array_join(_split_words(lines[place["line"]]), " ")
            return F.struct(place["node"].alias("node"), normalised.alias("content"))

        return F.transform("places", content)

    return texts.dropDuplicates(["document"]).select(
        F.inline(bind(_split_lines("text"), pick))
    )


def _with_deduplicated_text(documents: DataFrame, similarity: float) -> DataFrame:
    numbers = F.sort_array(F.collect_set("line")).alias("removed_lines")
    removals = (
        find_repeated_lines(documents, similarity).groupBy("document").agg(numbers)
    )

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines")
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    text = F.when(F.isnull("removed_lines"), F.col("row.text"))
    text = text.otherwise(bind(_split_lines("row.text"), remaining))
    rows = key_by_document(documents).join(removals, "document", "left")
    # As the output of a generator, the text is not built again by a filter that looks at it.
    return rows.select("row", "removed_lines", F.explode(F.array(text)).alias("text"))
