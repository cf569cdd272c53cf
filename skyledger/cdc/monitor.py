"""Monitor the CDC feed for schema drift, lost and late messages, delivery lag and hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc import decode
from skyledger.cdc.records import (
    CHANGE_ORDER,
    LOAD_DATE_EXPRESSIONS,
    MESSAGE_KEY,
    TEXT_KEY,
    to_change_records,
    case_by_entity,
    project_record,
)
from skyledger.functions import literals
from skyledger.model import Model
from skyledger.operators.frames import select_once
from skyledger.operators.joins import lookup_join, split_hot_keys
from skyledger.operators.ordered import (
    MAX_WINDOW_ROWS,
    first_per_key,
    over_clause,
    with_lag_lead,
    with_running_aggregate,
)
from skyledger.sources.scratch import materialize


def detect_schema_drift(feed: DataFrame, model: Model) -> DataFrame:
    """Report row image fields that are not in the model, and model columns that are missing."""
    expected_columns = case_by_entity(
        model, lambda entity: f"array({literals.texts(entity.column_names)})"
    )
    image_path = "IF(operation = 'delete', '$.payload.before', '$.payload.after')"
    field_lists = select_once(
        decode.decode(feed, model).filter("fault IS NULL OR fault = 'bad_row'"),
        *MESSAGE_KEY,
        "source_table",
        f"{LOAD_DATE_EXPRESSIONS['second']} AS load_date",
        f"map_keys(variant_get(parse_json(message), {image_path}, 'map<string, variant>')) AS sent",
        f"{expected_columns} AS declared",
    )
    mismatches = field_lists.selectExpr(
        "* EXCEPT (sent, declared)",
        """explode(map('unknown', array_except(sent, declared),
                       'missing', array_except(declared, sent))) AS (kind, names)""",
    ).selectExpr("* EXCEPT (names)", "explode(names) AS field_name")
    return (
        mismatches.distinct()
        .groupBy("source_table", "field_name", "kind")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(load_date) AS first_seen"),
            F.expr("max(load_date) AS last_seen"),
        )
    )


def find_chain_breaks(feed: DataFrame, model: Model) -> DataFrame:
    """Find changes inconsistent with their key's previous change, which indicates a lost message.

    Only meaningful for tables whose updates and deletes include a full before image. A message
    resent with a different seq is deduplicated as a replay rather than reported as a break.
    """
    decoded = decode.decode(feed, model, with_old_image=True).filter("fault IS NULL")
    before_record = project_record(model, "old_record", is_checked=False)
    decoded = decode.with_typed_record(decoded, model, "old_image", "old_record")
    decoded = select_once(
        decoded, "* EXCEPT (old_image, old_record)", f"{before_record} AS claimed"
    )
    changes = to_change_records(
        decoded, model, "second", "claimed", f"{decode.MESSAGE_DIGEST} AS digest"
    )
    materialized = materialize(changes.drop("hash_key", "received_at", "load_date"))
    hot_rows, cold_rows = split_hot_keys(materialized, TEXT_KEY, MAX_WINDOW_ROWS)
    hot_rows = first_per_key(hot_rows, ["digest"], CHANGE_ORDER)
    cold_rows = first_per_key(
        cold_rows.repartition(*TEXT_KEY), [*TEXT_KEY, "digest"], CHANGE_ORDER
    )
    after_record = "IF(operation = 'delete', NULL, record)"
    with_previous = with_lag_lead(
        hot_rows, TEXT_KEY, CHANGE_ORDER, None, {"actual": after_record}
    ).union(
        cold_rows.selectExpr(
            "*", f"lag({after_record}) {over_clause(TEXT_KEY, CHANGE_ORDER)} AS actual"
        )
    )
    problem_expr = """CASE
        WHEN operation = 'insert' THEN IF(actual IS NULL, NULL, 'already_live')
        WHEN actual IS NULL THEN 'not_live'
        WHEN claimed <> actual THEN 'before_differs' END"""
    validated = with_previous.selectExpr(
        *MESSAGE_KEY, "source_table", "key_text", f"{problem_expr} AS problem"
    )
    return validated.filter("problem IS NOT NULL")


def find_late_changes(changes: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer change to the same key, with the capture time gap."""
    entity_key = ["key_text", "source_table"]
    arrival_key = [*entity_key, "received_at"]
    messages = materialize(
        changes.select(*MESSAGE_KEY, *arrival_key, "ts_ms").distinct()
    )
    arrivals = messages.groupBy(*arrival_key).agg(
        F.expr("min(ts_ms) AS oldest"), F.expr("max(ts_ms) AS newest")
    )
    running_max = with_running_aggregate(
        arrivals, entity_key, ["received_at"], None, "max", "newest"
    )
    late = lookup_join(
        messages, running_max.filter("preceding > oldest"), arrival_key
    ).filter("preceding > ts_ms")
    return late.selectExpr(
        *MESSAGE_KEY,
        "source_table",
        "key_text",
        "received_at",
        "preceding - ts_ms AS behind_ms",
    )


def compute_delivery_lag(
    changes: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the maximum and approximate p50 and p99 delivery lag per source table and day."""
    lags = changes.selectExpr(
        *MESSAGE_KEY,
        "source_table",
        "to_date(load_date) AS capture_date",
        "unix_millis(received_at) - ts_ms AS lag_ms",
    ).distinct()
    quantiles = (
        f"approx_percentile(lag_ms, array(0.5, 0.99), {round(1 / relative_error)})"
    )
    return lags.groupBy("source_table", "capture_date").agg(
        F.expr("count(*) AS change_count"),
        F.expr("max(lag_ms) AS max_lag_ms"),
        F.expr(f"{quantiles}[0] AS p50_lag_ms"),
        F.expr(f"{quantiles}[1] AS p99_lag_ms"),
    )


def find_hot_keys(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of the feed's keyed rows, without shuffling the feed.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives. A
    second scan counts rows per candidate and aggregates all other rows into a single group.
    """
    keyed_rows = feed.filter("message_key IS NOT NULL").selectExpr(
        "struct(topic, message_key) AS key", "xxhash64(topic, message_key) AS key_hash"
    )
    candidates = keyed_rows.freqItems(["key_hash"], min_share / 2).first()[0]
    grouped = keyed_rows.groupBy(
        F.when(F.col("key_hash").isin(candidates), F.col("key")).alias("key")
    )
    counts_with_total = grouped.count().agg(
        F.expr("collect_list(struct(key, count)) AS counts"),
        F.expr("sum(count) AS total"),
    )
    return (
        counts_with_total.selectExpr("inline(counts)", "total")
        .filter(f"key IS NOT NULL AND count >= {min_share:f} * total")
        .selectExpr("key.*", "count AS estimated_rows")
    )
