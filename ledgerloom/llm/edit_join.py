"""Edit-distance self-join on lines, implemented with Spark SQL functions only.

If a line is split into `max_edits + 1` segments, at least one segment is unchanged by the edits.
Lines are therefore indexed by segment, and each line probes the index with the few substrings that
could be a segment of a line no longer than itself (Li et al., "Pass-Join", 2011). Candidate pairs
are verified with banded bit-parallel edit distance (Hyyrö, 2003).

Lines generated from one template share segments, which skews the join keys. Removing their common
text preserves their distances, so the remainders are segmented again recursively.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import broadcast_if_small
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.scratch import Materializer

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30
LINES_PER_TILE = 256
CROWDED_SEGMENT = 10_000


def line_digest(line: Column | str = "line") -> Column:
    """Return the 128-bit hash used to identify identical lines."""
    return F.unhex(F.md5(line))


def edit_distance_join(
    lines: DataFrame, max_edits: int, checkpoint: Materializer
) -> DataFrame:
    """Return `src`, `dst` and `distance` for each pair of distinct lines within `max_edits`.

    `src` and `dst` hold the `line_digest` of each `line`. The input may contain duplicates. Null
    lines and lines of at most `max_edits` characters are ignored.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")
    lines = lines.select("line", F.length("line").alias("length"))
    lines = lines.filter(F.col("length") > max_edits)
    candidates = checkpoint(
        _filter_by_shared_segment(lines, max_edits, checkpoint)
        .distinct()
        .withColumns({"digest": line_digest(), "bigrams": _bigram_parities("line")})
    )
    pairs = _find_candidate_pairs(candidates, max_edits, checkpoint)
    for side in ("src", "dst"):
        pairs = pairs.join(
            candidates.select("digest", "line").toDF(side, f"{side}_line"), side
        )
    distance = banded_edit_distance(F.col("src_line"), F.col("dst_line"), max_edits)
    pair_distances = checkpoint(pairs.select("src", "dst", distance.alias("distance")))
    return pair_distances.filter(F.col("distance") <= max_edits)


def banded_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in characters, capped at `max_edits + 1`."""

    def capped_distance(lengths: Column) -> Column:
        def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
            trimmed = (
                _split_chars(
                    F.substr(text, prefix_len + 1, lengths[i] - prefix_len - suffix_len)
                )
                for i, text in enumerate((first, second))
            )
            return _let(
                F.array(*trimmed),
                lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits),
            )

        def distance_after_prefix(prefix_len: Column) -> Column:
            suffix_len = _common_affix_length(
                F.right, first, second, F.array_min(lengths) - prefix_len
            )
            return _let(
                suffix_len, lambda suffix_len: trimmed_distance(prefix_len, suffix_len)
            )

        distance = _let(
            _common_affix_length(F.left, first, second, F.array_min(lengths)),
            distance_after_prefix,
        )
        return F.when(
            F.abs(lengths[0] - lengths[1]) > max_edits, max_edits + 1
        ).otherwise(distance)

    return _let(F.array(F.length(first), F.length(second)), capped_distance)


def _generate_probes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Explode each line into probes, each with a `key` and its substring's `start` and `width`.

    `is_own` marks the `max_edits + 1` probes that are the line's own segments.

    All segments of a line have the same width, which is part of the key. Widths are rounded down to
    three significant bits, so lines of similar length usually share a layout and one set of probes.
    The last segment is anchored to the end of the line. There is always an unchanged segment with
    no more edits than segments on either side of it, which bounds its shift.

    Keys are computed after the explode. Exploding an array of keys would make Spark copy every key
    expression into a filter, and compiling that generated code can exhaust the heap.
    """

    def rounded_width(length: Column) -> Column:
        exact_width = F.greatest(F.floor(length / (max_edits + 1)), F.lit(1))
        granularity = F.pow(2, F.greatest(F.floor(F.log2(exact_width)) - 2, F.lit(0)))
        return (F.floor(exact_width / granularity) * granularity).cast("int")

    probe_positions = [
        F.struct(F.lit(segment).alias("number"), F.lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-min(segment, max_edits - segment), segment + 1)
        if segment < max_edits or not shift
    ]
    length, width, segment, shift = map(F.col, ("length", "width", "number", "shift"))
    own_width = F.col("own_width")
    min_width = F.col("narrower_width")
    widths = F.when(min_width != own_width, F.array(own_width, min_width)).otherwise(
        F.array(own_width)
    )
    start = 1 + F.when(segment == max_edits, length - width).otherwise(
        segment * width + shift
    )
    key = F.xxhash64(width, segment, F.substr("line", "start", width)).alias("key")
    is_own_segment = ((F.col("layout") == 0) & (shift == 0)).alias("is_own")
    return (
        lines.withColumn("own_width", rounded_width(length))
        .withColumn("narrower_width", rounded_width(length - max_edits))
        .select("*", F.posexplode(widths).alias("layout", "width"))
        .select("*", F.inline(F.array(*probe_positions)))
        .withColumn("start", start)
        .select(*lines.columns, key, "start", "width", is_own_segment)
    )


def _filter_by_shared_segment(
    lines: DataFrame, max_edits: int, checkpoint: Materializer
) -> DataFrame:
    """Keep lines with a probe-to-segment match with a different line, matching on hashes only.

    No text is shuffled to find the matches.
    """
    keyed_lines = lines.withColumn("line_key", F.xxhash64("line"))
    probes = checkpoint(
        _generate_probes(keyed_lines, max_edits).select("line_key", "key", "is_own")
    )
    is_shared = (F.min("line_key") != F.max("line_key")) & F.bool_or("is_own")
    keys = probes.groupBy("key").agg(is_shared.alias("is_shared"))
    shared_keys = checkpoint(keys.filter("is_shared").select("key"))
    matched = (
        probes.join(broadcast_if_small(shared_keys), "key", "semi")
        .select("line_key")
        .distinct()
    )
    return keyed_lines.join(
        broadcast_if_small(checkpoint(matched)), "line_key", "semi"
    ).drop("line_key")


def _find_candidate_pairs(
    lines: DataFrame, max_edits: int, checkpoint: Materializer
) -> DataFrame:
    """Match longer lines' probes to shorter lines' segments, then filter by length and bigrams.

    At each level, `line` is the remainder of the `whole` line and `scope` is the parent skewed key.
    Only the few keys that need multiple tiles are tracked, which avoids a shuffle of the probes.
    """
    line_metadata = F.struct("length", "digest", "bigrams").alias("whole")
    lines = lines.select("line", "length", line_metadata)
    lines = lines.withColumns({"scope": _long_lit(0), "is_indexed": F.lit(True)})
    pairs_by_level = []
    while True:
        probes = _generate_probes(lines, max_edits).select(
            "whole",
            F.xxhash64("scope", "key").alias("key"),
            (F.col("is_indexed") & F.col("is_own")).alias("is_indexed"),
            F.overlay("line", F.lit(""), "start", "width").alias("line"),
            (F.col("length") - F.col("width")).alias("length"),
        )
        key_stats = (
            probes.filter("is_indexed")
            .groupBy("key")
            .agg(
                F.ceil(F.count("*") / LINES_PER_TILE).alias("tiles"),
                (
                    (F.count("*") > CROWDED_SEGMENT) & (F.min("length") > max_edits)
                ).alias("is_crowded"),
            )
        )
        large_keys = checkpoint(
            key_stats.filter((F.col("tiles") > 1) | F.col("is_crowded"))
        )
        pairs_by_level.append(_join_probes_to_segments(probes, large_keys, max_edits))
        if large_keys.filter("is_crowded").isEmpty():
            return reduce(DataFrame.union, pairs_by_level).distinct()
        skewed = probes.join(large_keys.filter("is_crowded"), "key", "semi")
        skewed = skewed.filter(F.col("length") > max_edits).withColumnRenamed(
            "key", "scope"
        )
        lines = checkpoint(_strip_common_affixes(skewed, max_edits))


def _strip_common_affixes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Strip the common prefix and suffix within each `scope`, leaving enough text to segment."""
    reversed_line = F.reverse("line")
    bounds = lines.groupBy("scope").agg(
        F.array(F.min("line"), F.max("line")).alias("heads"),
        F.array(F.min(reversed_line), F.max(reversed_line)).alias("tails"),
        (F.min("length") - max_edits - 1).alias("spare"),
    )
    forward, reverse, max_trim, prefix_len = map(
        F.col, ("heads", "tails", "spare", "head")
    )
    affixes = bounds.withColumn(
        "head", _common_affix_length(F.left, forward[0], forward[1], max_trim)
    )
    affixes = affixes.withColumn(
        "tail",
        _common_affix_length(F.left, reverse[0], reverse[1], max_trim - prefix_len),
    )
    length = F.col("length") - prefix_len - F.col("tail")
    trimmed = {"line": F.substr("line", prefix_len + 1, length), "length": length}
    return (
        join_aggregated_lookup(lines, affixes, ["scope"])
        .withColumns(trimmed)
        .select(lines.columns)
    )


def _join_probes_to_segments(
    entries: DataFrame, large_keys: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs for the keys not flagged as skewed (`is_crowded`).

    Keys in `large_keys` are salted: their indexed lines are spread over several tiles, and each
    probe is replicated to all of them. Other keys use a single tile.
    """
    tiled = (
        entries.select("key", "whole", "is_indexed")
        .join(large_keys, "key", "left")
        .fillna({"tiles": 1, "is_crowded": False})
        .filter(~F.col("is_crowded"))
    )
    salt = F.pmod(F.hash("whole"), F.col("tiles")).alias("tile")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    index = tiled.filter("is_indexed").select("key", salt, F.col("whole").alias("src"))
    probes = tiled.select("key", all_salts, F.col("whole").alias("dst"))
    src, dst = F.col("src"), F.col("dst")
    return (
        index.join(probes, ["key", "tile"])
        .filter((src < dst) & (dst["length"] - src["length"] <= max_edits))
        .filter(F.bit_count(src["bigrams"].bitwiseXOR(dst["bigrams"])) <= 4 * max_edits)
        .select(src["digest"].alias("src"), dst["digest"].alias("dst"))
    )


def _bigram_parities(line: str) -> Column:
    """Return a 64-bit parity signature of hashed bigrams. One edit flips at most four bits."""

    def compute_signature(chars: Column) -> Column:
        next_chars = F.slice(chars, 2, F.size(chars))
        bits = F.zip_with(
            chars, next_chars, lambda a, b: _bit(F.hash(a, b).bitwiseAND(63))
        )
        return F.aggregate(bits, _long_lit(0), lambda acc, bit: acc.bitwiseXOR(bit))

    return _let(F.split(line, ""), compute_signature)


def _bit_parallel_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays whose lengths differ by at most `max_edits`.

    Bit k represents the DP matrix cell k - `max_edits` rows below the main diagonal. `rises` and
    `falls` (VP and VN in Hyyrö's notation) mark the cells that are one more, or one less, than the
    cell above. HP and HN are the horizontal equivalents, and D0 marks zero diagonal deltas. The
    distance is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_diagonal_mask = (1 << max_edits) - 1
    length_diff = F.size(rows) - F.size(columns)

    def match_mask(char: Column, col_index: Column) -> Column:
        matches = (
            F.get(rows, col_index + (k - max_edits)) == char for k in range(band_width)
        )
        bits = (
            F.when(is_match, _long_lit(1 << k)).otherwise(0)
            for k, is_match in enumerate(matches)
        )
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(
            vp.alias("rises"), vn.alias("falls"), distance.alias("distance")
        )

    def advance(state: Column, eq_mask: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            d0_shifted = F.shiftright(d0, 1)
            return make_state(
                hn.bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - F.getbit(d0, length_diff + max_edits),
            )

        carry_bits = (eq_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        d0 = carry_bits.bitwiseOR(eq_mask).bitwiseOR(vn).bitwiseAND(band_mask)
        return F.when(state["distance"] > max_edits, state).otherwise(
            _let(d0, next_state)
        )

    initial = make_state(
        _long_lit(band_mask - above_diagonal_mask),
        _long_lit(above_diagonal_mask),
        F.abs(length_diff),
    )
    return F.aggregate(F.transform(columns, match_mask), initial, advance)["distance"]


def _common_affix_length(
    affix_fn: Callable, first: Column, second: Column, max_len: Column
) -> Column:
    """Binary search for the length of the common prefix or suffix, up to `max_len` characters."""

    def try_extend(matched_len: Column, step: Column) -> Column:
        new_len = matched_len + step
        is_match = (new_len <= max_len) & (
            affix_fn(first, new_len) == affix_fn(second, new_len)
        )
        return F.when(is_match, new_len).otherwise(matched_len)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(31))]), F.lit(0), try_extend
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not guarantee this in lambdas."""
    return F.transform(F.array(value), body)[0]


def _split_chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", _long_lit(1), place)


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("bigint")
