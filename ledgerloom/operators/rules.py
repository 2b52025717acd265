"""Matching rows against prioritised wildcard rules.

A rule belongs to a key, such as a logical account, and has one cell per attribute: a value that the
row must have, or '*' for any. Rules that specify the highest-priority attributes take precedence.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnLike, all_not_null, as_column, fill_null

WILDCARD = "*"
# Sentinel cell value that matches a null attribute.
NULL_CELL = "NULL"

# One bit per rule in a bigint, excluding the sign bit.
RULES_PER_BLOCK = 63
# Above this many rules, the index uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_RULES = 100_000


def is_effective_as_of(effective_to: ColumnLike, as_of: date) -> Column:
    """Return true if a record is still effective on `as_of`. `effective_to` is exclusive."""
    return as_column(effective_to) > as_of


def priority_weight(priority: ColumnLike) -> Column:
    """Return 2^(10 - priority), so each priority outweighs all lesser ones; 0 for null or 0."""
    priority = as_column(priority)
    return F.when(priority != 0, F.pow(2.0, 10.0 - priority)).otherwise(0.0)


def specificity_score(attributes: Sequence[str]) -> Column:
    """Sum the `<attribute>_weight` columns of the non-wildcard attributes."""
    weights = (
        F.when(F.col(name) == WILDCARD, 0.0).otherwise(F.col(f"{name}_weight"))
        for name in attributes
    )
    return reduce(add, weights)


def build_rule_matrix(
    rules: DataFrame, attributes: Sequence[str], as_of: date
) -> DataFrame:
    """Return one row per rule and priority record where both are effective on `as_of`.

    Adds `priority_no`, a weight per attribute and the `score`. `effective_to` becomes the earlier
    of the two expiry dates.
    """
    record = F.col("_record")
    is_effective = is_effective_as_of("effective_to", as_of) & is_effective_as_of(
        record.effective_to, as_of
    )
    weights = {f"{name}_weight": priority_weight(record[name]) for name in attributes}
    return (
        rules.select("*", F.posexplode("priorities").alias("priority_no", "_record"))
        .filter(is_effective)
        .withColumns(
            {**weights, "effective_to": F.least("effective_to", record.effective_to)}
        )
        .withColumn("score", specificity_score(attributes))
        .drop("priorities", "_record")
    )


class RuleIndex:
    """A bitmap index over a rule matrix that tests a row against 63 rules at a time.

    Each key's rules are ranked by score and then `rule_id`, and split into blocks with one bit per
    rule. For each attribute, a block maps values to bitmasks of the rules that accept them. ANDing
    the masks of all attributes gives the matching rules, and the lowest set bit is the top-ranked
    match. Each row therefore needs a few lookups rather than a comparison with every rule, and its
    attributes need not be shuffled.

    `match` finds each row's set of rules; `first_rule`, `best_rules` and `all_rules` resolve that
    set to rule columns. Between the two steps, rows may be aggregated by `match_columns`.

    A null cell matches nothing. A null attribute matches '*' and 'NULL', unless the attribute is
    `required`, in which case the row matches no rule.
    """

    def __init__(
        self,
        matrix: DataFrame,
        key: str,
        attributes: Sequence[str],
        required: Sequence[str] = (),
        max_broadcast_rules: int = MAX_BROADCAST_RULES,
    ):
        self.matrix = matrix
        self.match_columns = [key, "_first", "_matches"]
        self._key = key
        self._attributes = attributes
        self._required = required
        counts_by_key = matrix.groupBy(key).count()
        rule_count, max_per_key = counts_by_key.agg(
            F.sum("count"), F.max("count")
        ).first()
        self._is_small = (rule_count or 0) <= max_broadcast_rules
        self._block_count = ((max_per_key or 1) - 1) // RULES_PER_BLOCK + 1
        rank_window = Window.partitionBy(key).orderBy(
            F.desc("score"), "rule_id", "priority_no"
        )
        self._ranked = matrix.withColumn(
            "_rank", F.row_number().over(rank_window) - 1
        ).withColumns(
            {
                "_block": F.expr(f"int(_rank div {RULES_PER_BLOCK})"),
                "_bit": F.expr(f"shiftleft(1L, _rank % {RULES_PER_BLOCK})"),
            }
        )

    def match(
        self, df: DataFrame, keep_cols: Sequence[str], *, only_hits: bool = False
    ) -> DataFrame:
        """Return one row per distinct value of `keep_cols`, with `match_columns` added.

        Rows with equal `keep_cols` are treated as duplicates and deduplicated in a single shuffle.
        With `only_hits`, rows that match no rule are dropped before the shuffle.
        """
        hits = df.join(self._blocks(), self._key, "left").withColumn(
            "_hits", self._hit_bits()
        )
        if only_hits:
            hits = hits.filter(F.col("_hits") != 0)
        lowest_bit = F.expr("bit_count(~_hits & (_hits - 1))")
        first_rank = F.when(
            F.col("_hits") != 0, F.col("_block") * RULES_PER_BLOCK + lowest_bit
        )
        return hits.groupBy(*dict.fromkeys([*keep_cols, self._key])).agg(
            F.min(first_rank).alias("_first"),
            self._bits_by_block("_hits").alias("_matches"),
        )

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no rule, including duplicates."""
        blocks = self._blocks().withColumnRenamed(self._key, "_key")
        is_match = (F.col(self._key) == F.col("_key")) & (self._hit_bits() != 0)
        return df.join(blocks, is_match, "anti")

    def tied(self, matched: DataFrame) -> DataFrame:
        """Return the matched rows where multiple rules tie for the top score."""
        score_masks = self._ranked.groupBy(self._key, "score").agg(
            self._bits_by_block("_bit").alias("_equals")
        )
        top_match_counts = (
            F.bit_count(F.col("_matches")[block].bitwiseAND(F.col("_equals")[block]))
            for block in range(self._block_count)
        )
        scored = self.first_rule(matched, "score").join(
            self._sized(score_masks), [self._key, "score"]
        )
        return scored.filter(reduce(add, top_match_counts) > 1).select(matched.columns)

    def first_rule(self, matched: DataFrame, *columns: ColumnLike) -> DataFrame:
        """Add columns of the top-ranked match, or null if none. Lowest `rule_id` breaks ties."""
        rules = self._ranked.select(self._key, F.col("_rank").alias("_first"), *columns)
        return matched.join(self._sized(rules), [self._key, "_first"], "left")

    def best_rules(self, matched: DataFrame, *columns: ColumnLike) -> DataFrame:
        """Return one row per matching rule with the top `score`. Unmatched rows are dropped."""
        return self._expand(self.first_rule(matched, "score"), ["score"], columns)

    def all_rules(self, matched: DataFrame, *columns: ColumnLike) -> DataFrame:
        """Return one row per matching rule, regardless of score. Unmatched rows are dropped."""
        return self._expand(matched, [], columns)

    def _expand(
        self,
        matched: DataFrame,
        extra_keys: Sequence[str],
        columns: Sequence[ColumnLike],
    ) -> DataFrame:
        join_keys = [self._key, "_block", *extra_keys]
        rules = self._sized(self._ranked.select(*join_keys, "_bit", *columns))
        return (
            matched.select("*", F.posexplode("_matches").alias("_block", "_hits"))
            .filter(F.col("_hits") != 0)
            .join(rules, join_keys)
            .filter(F.col("_hits").bitwiseAND(F.col("_bit")) != 0)
            .drop("_block", "_hits", "_bit")
        )

    def _blocks(self) -> DataFrame:
        """Build a wildcard bitmask and a value-to-bitmask map per key, block and attribute."""
        cells = self._ranked.unpivot(
            [self._key, "_block", "_bit"], list(self._attributes), "attribute", "cell"
        )
        value_masks = cells.groupBy(self._key, "_block", "attribute", "cell").agg(
            F.bit_or("_bit").alias("bits")
        )
        lookups = []
        for name in self._attributes:
            is_literal = f"attribute = '{name}' AND cell <> '{WILDCARD}'"
            is_wildcard = f"attribute = '{name}' AND cell = '{WILDCARD}'"
            entries = f"collect_list(struct(cell, bits)) FILTER (WHERE {is_literal})"
            lookups.append(F.expr(f"map_from_entries({entries}) AS _named_{name}"))
            lookups.append(F.expr(f"bit_or(if({is_wildcard}, bits, 0)) AS _any_{name}"))
        return self._sized(value_masks.groupBy(self._key, "_block").agg(*lookups))

    def _hit_bits(self) -> Column:
        """Return the bitmask of rules in the joined block that match all of a row's attributes."""
        attribute_masks = (
            f"(_any_{name} | coalesce(_named_{name}[coalesce({name}, '{NULL_CELL}')], 0))"
            for name in self._attributes
        )
        return F.when(
            all_not_null(self._key, *self._required),
            F.expr(" & ".join(attribute_masks)),
        )

    def _bits_by_block(self, mask_col: str) -> Column:
        """Aggregate `mask_col` with bitwise OR into an array of one bitmask per block."""
        block_masks = (
            F.bit_or(F.when(F.col("_block") == block, F.col(mask_col)))
            for block in range(self._block_count)
        )
        return F.array(*(fill_null(mask, 0) for mask in block_masks))

    def _sized(self, rules: DataFrame) -> DataFrame:
        """Broadcast small rule sets. Rebalance large ones so skewed partitions can be split."""
        return F.broadcast(rules) if self._is_small else rules.hint("rebalance")
