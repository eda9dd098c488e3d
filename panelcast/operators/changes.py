"""Change data capture (CDC) and late-label feeds, which may be duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import present, quote, quote_all, with_expressions
from panelcast.operators.chunks import Splitter
from panelcast.operators.lookup import salted_join
from panelcast.roles import Roles
from panelcast.sources.table import DELETED_COL

IS_KNOWN_CHANGE = "coalesce(change_type IN ('upsert', 'delete'), false)"

# Ordering columns that determine the latest record for a key.
CHANGE_ORDER = ("changed_at", "change_id")
LABEL_ORDER = ("reported_at", "label_id")


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Aggregating allows map-side combining and streaming."""
    value_cols = quote_all(name for name in df.columns if name != key)
    latest = F.max_by(F.struct(*value_cols), F.struct(*quote_all(order_cols))).alias(
        "_latest"
    )
    return df.groupBy(quote(key)).agg(latest).select(quote(key), "_latest.*")


def latest_changes(
    changes_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest change per key, with ``columns``, its time and ID, and ``_deleted``."""
    valid_df = changes_df.where(IS_KNOWN_CHANGE).selectExpr(
        *quote_all([*columns, *CHANGE_ORDER]),
        f"change_type = 'delete' AS {DELETED_COL}",
    )
    return latest_per_key(valid_df, key, CHANGE_ORDER)


def unknown_changes(changes_df: DataFrame) -> DataFrame:
    """Return changes whose type is not exactly ``upsert`` or ``delete``, deduplicated by ID."""
    return changes_df.where(f"NOT {IS_KNOWN_CHANGE}").dropDuplicates(["change_id"])


def with_label_source(panel_df: DataFrame, roles: Roles) -> DataFrame:
    """Set non-finite targets to null and add a ``label_source`` of ``original`` or ``none``."""
    target = present(roles.target)
    label_source = f"IF({target} IS NULL, 'none', 'original')"
    return with_expressions(
        panel_df, {roles.target: target, "label_source": label_source}
    )


def relabelled_rows(
    panel_df: DataFrame, labels_df: DataFrame, roles: Roles
) -> DataFrame:
    """Apply the latest finite labels and return only changed rows. Panel keys must be unique."""
    valid_df = labels_df.selectExpr(
        *quote_all([roles.key, *LABEL_ORDER]), f"{present(roles.target)} AS _late"
    ).where("_late IS NOT NULL")
    latest_df = latest_per_key(valid_df, roles.key, LABEL_ORDER).drop(*LABEL_ORDER)
    stale_df = panel_df.join(latest_df, roles.key).where(
        f"label_source != 'late' OR {quote(roles.target)} != _late"
    )
    updated_df = with_expressions(
        stale_df, {roles.target: "_late", "label_source": "'late'"}
    )
    return updated_df.select(*quote_all(panel_df.columns))


def find_invalid_labels(
    panel_df: DataFrame, labels_df: DataFrame, roles: Roles
) -> DataFrame:
    """Return deduplicated labels with no finite value or matching row, tagged with ``problem``."""
    keys_df = panel_df.selectExpr(quote(roles.key), "true AS _known")
    skewed_keys = Splitter(labels_df).crowded([roles.key])
    joined_df = salted_join(
        labels_df.dropDuplicates(["label_id"]), keys_df, skewed_keys
    )
    problem_expr = (
        f"CASE WHEN {present(roles.target)} IS NULL THEN 'no_value' "
        "WHEN _known IS NULL THEN 'unknown_row' END"
    )
    validated_df = with_expressions(joined_df, {"problem": problem_expr})
    return validated_df.where("problem IS NOT NULL").drop("_known")
