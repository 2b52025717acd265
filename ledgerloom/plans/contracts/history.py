"""Contract history of sold items: latest terms, change history and renewal lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.contracts import is_processed
from ledgerloom.operators.graphs import connected_components, with_component
from ledgerloom.operators.joins import join_aggregated_lookup, with_group_aggregates
from ledgerloom.operators.sequences import SkewAwareWindow
from ledgerloom.operators.versions import get_latest_by_id
from ledgerloom.sources.increments import apply_in_increments
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table

SOLD_ITEM_KEY = ["source", "item_id"]

_CURRENT_COLUMNS = (
    "contract_id",
    "order_id",
    "serial_id",
    "product_code",
    "issue_num",
    "udac",
    "transaction_type",
    "transaction_amount",
    "contract_term",
    "created_ts",
)


def get_processed_versions(versions: DataFrame) -> DataFrame:
    """Return the processed versions with a non-null `item_id`."""
    return versions.filter(is_processed() & F.col("item_id").isNotNull())


def latest_per_item(versions: DataFrame) -> DataFrame:
    """Return the version with the highest `contract_id` for each sold item.

    Creation timestamps are ignored because they can disagree with the id order.
    """
    return get_latest_by_id(versions, SOLD_ITEM_KEY, "contract_id")


def merge_contract_extract(draft: Draft, extract: DataFrame) -> None:
    """Upsert an extract's processed versions into the `contracts` table.

    The highest id per item is kept, so extracts may arrive out of order, overlap or be replayed.
    """
    updates = get_processed_versions(extract).select(*SOLD_ITEM_KEY, *_CURRENT_COLUMNS)
    draft.upsert("contracts", updates, SOLD_ITEM_KEY, latest_per_item)


def contract_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    months_per_increment: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert each sold item's latest processed version into the `contracts` table.

    Versions are batched by creation time, with one commit per increment. A rerun processes only
    the increments that are missing or have new rows.
    """
    store = Store(spark, output_dir)
    versions = get_processed_versions(read_table(spark, data_dir, "contract_versions"))
    apply_in_increments(
        versions, "contract_id", months_per_increment, store, merge_contract_extract
    )
    return store.read("contracts")


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each sold item's terms, with `valid_from` and `valid_to`.

    Consecutive versions with identical terms form one validity interval (`spell_no`). Reverting to
    earlier terms starts a new interval.
    """
    term_columns = ["udac", "transaction_amount", "contract_term"]
    processed = get_processed_versions(read_table(spark, data_dir, "contract_versions"))
    versions = processed.select(
        *SOLD_ITEM_KEY, "contract_id", "created_ts", *term_columns
    ).distinct()
    item_window = SkewAwareWindow(processed, SOLD_ITEM_KEY, ["contract_id"])

    terms_changed = ~F.col("previous").eqNullSafe(F.struct(*term_columns))
    lagged_df = item_window.between_steps(
        item_window.with_previous(versions, *term_columns)
    )
    intervals = (
        item_window.running_totals(lagged_df, spell_no=terms_changed.cast("int"))
        .groupBy(*SOLD_ITEM_KEY, "spell_no", *term_columns)
        .agg(
            F.min("contract_id").alias("contract_id"),
            F.count("*").alias("version_count"),
            F.min_by("created_ts", "contract_id").alias("valid_from"),
        )
    )
    return item_window.with_next(
        item_window.between_steps(intervals), "valid_from"
    ).select(
        *SOLD_ITEM_KEY,
        F.col("spell_no").cast("int"),
        *term_columns,
        F.col("contract_id").alias("first_contract_id"),
        "version_count",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
    )


def contract_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sold items into lineages: connected components of items that share serial numbers.

    A lineage tracks one advertisement across renewals, reissued serials and both sales systems,
    and is identified by its minimum `item_id`. Each item is connected to the minimum item of each
    of its serials rather than pairwise, so a serial shared by n items produces only n edges.
    """
    item_serials = (
        read_table(spark, data_dir, "contract_versions")
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id", "serial_id")
        .agg(F.min("created_ts").alias("created_ts"))
    )
    anchors = item_serials.groupBy("serial_id").agg(F.min("item_id").alias("anchor"))
    item_serials = materialize(
        join_aggregated_lookup(item_serials, anchors, ["serial_id"], "left"), "serials"
    )
    components = connected_components(
        item_serials.select("item_id", "anchor").toDF("src", "dst")
    )
    items = item_serials.groupBy("item_id").agg(
        F.count_if(F.col("anchor") == F.col("item_id")).alias("anchored_serials"),
        F.min("created_ts").alias("created_ts"),
    )
    lineages = with_group_aggregates(
        with_component(items, "item_id", components),
        ["component"],
        F.min("item_id").alias("lineage_id"),
        F.count("*").alias("item_count"),
        F.sum("anchored_serials").alias("serial_count"),
        F.min("created_ts").alias("first_created_ts"),
    )
    return lineages.drop("component", "anchored_serials", "created_ts")
