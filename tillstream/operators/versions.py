"""Transaction versioning: deduplication, upserts, version history and change data capture.

Conflicts are resolved as last-write-wins by arrival order, regardless of transaction date. Nulls
in a later version overwrite existing values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    first,
    isnotnull,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import differing_fields, all_not_null
from tillstream.functions.ordering import arrival
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.ranking import latest_per_key
from tillstream.operators.totals import CATEGORY
from tillstream.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    POSITION,
    TRANSACTION_COLUMNS,
    VALUE_COLUMNS,
)
from tillstream.storage import materialize

_ID_COLUMN = "transaction_id"


def get_latest_versions(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the latest message in arrival order."""
    return latest_per_key(transactions, [_ID_COLUMN], ARRIVAL_ORDER)


def with_null_arrival_columns(stored: DataFrame) -> DataFrame:
    """Add null arrival columns so that stored rows sort before any message."""
    return stored.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in ARRIVAL}
    )


def apply_upserts(stored: DataFrame, transactions: DataFrame) -> DataFrame:
    """Upsert messages into stored rows, returning each id's latest version with arrival columns."""
    versions = transactions.select(*TRANSACTION_COLUMNS, *ARRIVAL_ORDER)
    return get_latest_versions(versions.unionByName(with_null_arrival_columns(stored)))


def merge_with_actions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` and label each resulting row with the `action` taken.

    Both inputs must have one row per id and the arrival columns. Unlike a full join, a left join
    plus an anti join lets Spark avoid shuffling the stored rows when `changes` is small.
    """

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            _ID_COLUMN,
            struct(*VALUE_COLUMNS).alias(name),
            arrival().alias(f"{name}_at"),
        )

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (col("new_at") < col("old_at")), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    inserted = changes.join(
        stored.join(changes, _ID_COLUMN, "left_semi"), _ID_COLUMN, "left_anti"
    )
    return (
        prepare_join_side(stored, "old")
        .join(prepare_join_side(changes, "new"), _ID_COLUMN, "left")
        .unionByName(prepare_join_side(inserted, "new"), allowMissingColumns=True)
        .withColumn("action", action)
        .withColumn("merged", when(col("action") == "kept", old).otherwise(new))
        .select(_ID_COLUMN, "merged.*", "action")
    )


def compute_restated_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the old and new total for each day and category affected by upserting `changes`.

    A total is null when the group has no transactions.
    """

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        group_key = struct(
            day_of("transaction_date").alias("transaction_date"),
            col("product_category").alias("category"),
        )
        contribution = struct(
            when(all_not_null("transaction_date", "product_category"), group_key).alias(
                "pair"
            ),
            coalesce("total_amount", lit(0.0)).alias("amount"),
        )
        return df.select(_ID_COLUMN, contribution.alias(name))

    group_key = col("pair")
    return (
        prepare_join_side(stored, "old")
        .join(prepare_join_side(changes, "new"), _ID_COLUMN, "full")
        .withColumn("new", coalesce("new", "old"))
        .withColumn("pair", explode(array("old.pair", nullif("new.pair", "old.pair"))))
        .filter(group_key.isNotNull())
        .groupBy(*(group_key[name].alias(name) for name in CATEGORY.key))
        .agg(
            count_if(~col("old").eqNullSafe(col("new"))).alias("moved"),
            F.sum(when(group_key == col("old.pair"), col("old.amount"))).alias(
                "old_total"
            ),
            F.sum(when(group_key == col("new.pair"), col("new.amount"))).alias(
                "new_total"
            ),
        )
        .filter(col("moved") > 0)
    )


def build_version_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per transaction version and its validity interval.

    Consecutive identical messages for an id count as a single version.
    """
    packed = materialize(_pack_value_columns(transactions))
    groups_by_id = OrderedGroups(packed, [_ID_COLUMN], ARRIVAL_ORDER)
    content = col("content")
    changed_content = when(~content.eqNullSafe(col("previous_content")), content)
    flagged = groups_by_id.with_previous(packed, "content").withColumn(
        "opened", changed_content
    )
    is_new_version = isnotnull("opened")
    numbered = groups_by_id.with_running_sum(
        flagged, "number", is_new_version.cast("int")
    )

    # The first message of a version also ends the previous version, so explode it into both.
    number = col("number")
    is_own_version = col("version") == col("number")
    affected_versions = sequence(
        when(is_new_version & (number > 1), number - 1).otherwise(number), number
    )
    return (
        numbered.withColumn("version", explode(affected_versions.cast("array<int>")))
        .groupBy(_ID_COLUMN, "version")
        .agg(
            F.min("msg_time").alias("valid_from"),
            F.max(when(~is_own_version, col("msg_time"))).alias("valid_to"),
            count_if(is_own_version).alias("deliveries"),
            first(when(is_own_version, col("opened")), ignorenulls=True).alias(
                "content"
            ),
        )
        .select("*", "content.*")
        .drop("content")
    )


def build_change_feed(stored: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the inserts and updates from applying messages to `stored` in order, minus no-ops."""
    packed = materialize(_pack_value_columns(transactions))
    # The stored table is much larger, so filter it to the incoming ids to avoid sorting all of it.
    matched = stored.join(packed.select(_ID_COLUMN).distinct(), _ID_COLUMN, "left_semi")
    all_versions = packed.unionByName(
        _pack_value_columns(with_null_arrival_columns(matched))
    )
    previous = col("previous_content")
    content = col("content")
    changed_columns = concat_ws(
        ",", *differing_fields(previous, content, sorted(VALUE_COLUMNS))
    )
    return (
        OrderedGroups(packed, [_ID_COLUMN], ARRIVAL_ORDER)
        .with_previous(all_versions, "content")
        .filter(isnotnull("msg_offset") & ~content.eqNullSafe(previous))
        .select(
            *POSITION,
            _ID_COLUMN,
            when(previous.isNull(), "insert").otherwise("update").alias("operation"),
            when(previous.isNotNull(), changed_columns).alias("changed_columns"),
            previous["total_amount"].alias("old_amount"),
            content["total_amount"].alias("new_amount"),
        )
    )


def _pack_value_columns(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        _ID_COLUMN, *ARRIVAL_ORDER, struct(*VALUE_COLUMNS).alias("content")
    )
