"""Operators over the raw change feed.

The feed holds one row per delivered change record.  Records can be delivered
more than once; copies share their ``seq`` and every other value, so
"distinct seq" is the unit for anything that counts changes rather than
deliveries.  Every operator here is a declarative DataFrame plan: filters,
projections and partially aggregated group-bys, with no Python in the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.dates import iso_text, partition_parts, ts_literal
from tributary.functions.images import (
    DECODED_TAGS,
    attribute_tags,
    decode_tagged,
    decoded_columns,
    number_is_valid,
    parse_image,
)
from tributary.functions.naming import ENTITIES, entity_of, table_name
from tributary.schemas import ENTITY_ATTRIBUTES, all_attributes
from tributary.sources.store import literal_rows

KEPT_EVENTS = ("INSERT", "MODIFY")
CHANGE_COLUMNS = (
    "seq",
    "event_id",
    "event_name",
    "source_arn",
    "created_at",
    "arrived_at",
    "keys",
    "new_image",
    "old_image",
)


def is_kept(changes_event: Column, image: Column) -> Column:
    """Inserts and modifies (exact case) that carry a new image."""
    return changes_event.isin(*KEPT_EVENTS) & image.isNotNull()


def filter_changes(changes: DataFrame) -> DataFrame:
    """Keep the change records the raw layer stores; repeats stay repeated."""
    return changes.where(is_kept(F.col("event_name"), F.col("new_image")))


def with_routing(changes: DataFrame) -> DataFrame:
    """Add ``table_name`` (second ``/`` segment of the stream id) and ``entity``."""
    return changes.withColumn("table_name", table_name("source_arn")).withColumn(
        "entity", entity_of(F.col("table_name"))
    )


def distinct_changes(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``.  Copies are identical in every column, so any copy
    may stand for it.

    With ``columns`` the records are first reduced to those columns (``seq``
    included) and deduplicated on all of them: a hash aggregate keyed on the
    columns, combined map-side, so redelivery storms collapse before the
    shuffle and unused columns (the large images) are never shuffled.
    """
    if columns is None:
        return changes.dropDuplicates(["seq"])
    wanted = ["seq"] + [c for c in columns if c != "seq"]
    return changes.select(*wanted).distinct()


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with all columns of a copy and ``copies``, the delivery count."""
    others = [c for c in changes.columns if c != "seq"]
    return changes.groupBy("seq").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )


def entity_changes(changes: DataFrame, entity: str) -> DataFrame:
    """Kept-able records (non-null new image) routed to ``entity``."""
    routed = with_routing(changes)
    return routed.where(F.col("new_image").isNotNull() & (F.col("entity") == entity))


def decode_images(
    changes: DataFrame,
    attributes: Mapping[str, T.DataType],
    image: str = "new_image",
    keep: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Decode the tagged ``image`` column into one typed column per attribute."""
    parsed = changes.select(*keep, parse_image(F.col(image), attributes).alias("_image"))
    return parsed.select(*keep, *decoded_columns(F.col("_image"), attributes))


def decode_entity_images(changes: DataFrame, entity: str) -> DataFrame:
    """Distinct-seq records of ``entity`` with their new images decoded."""
    records = distinct_changes(entity_changes(changes, entity), ["seq", "new_image"])
    return decode_images(records, ENTITY_ATTRIBUTES[entity])


TAG_TYPES = {"S": T.StringType(), "N": T.DoubleType(), "BOOL": T.BooleanType(), "L": T.ArrayType(T.StringType())}
#: Columns of a raw log that no attribute may take.
RESERVED = ("_seq", "_event_name", "_event_timestamp", "_table_name", "table", "year", "month", "day")


class LogColumn(NamedTuple):
    """A raw-log column and what it holds: the values that an attribute has under one type tag."""

    name: str
    attribute: str
    tag: str


def declared_columns(attributes: Mapping[str, T.DataType] | None = None) -> list[LogColumn]:
    """A column for each attribute, by default the known ones, with the tag of its declared type."""
    tags = {kind.simpleString(): tag for tag, kind in TAG_TYPES.items()}
    attributes = all_attributes() if attributes is None else attributes
    return [LogColumn(name, name, tags[kind.simpleString()]) for name, kind in attributes.items() if name not in RESERVED]


def found_columns(changes: DataFrame, known: Sequence[LogColumn] = ()) -> list[LogColumn]:
    """Columns for every attribute and decodable tag of the stored images.

    ``known`` columns of earlier runs (the declared ones without any) keep their
    meaning, so a column never changes its type.  A new attribute gets a column
    of its own name.  Where that name is taken, by another tag of the attribute
    or a name that differs in case only, the tag is added to it.  Only the list
    of names and tags reaches the driver.
    """
    columns = list(known) or declared_columns()
    taken = {c.name.lower() for c in columns} | set(RESERVED)
    held = {(c.attribute, c.tag) for c in columns}
    tags = filter_changes(changes).select(F.explode(attribute_tags(F.col("new_image"))).alias("attribute", "value"))
    counts = tags.select("attribute", F.explode(F.map_keys("value")).alias("tag")).groupBy("attribute", "tag").count()
    for row in counts.where(F.col("tag").isin(*TAG_TYPES)).orderBy(F.desc("count"), "attribute", "tag").collect():
        if (row["attribute"], row["tag"]) not in held:
            name = row["attribute"]
            if name.lower() in taken:
                name += f"_{row['tag']}"
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            columns.append(LogColumn(name, row["attribute"], row["tag"]))
    return columns


def to_bronze(
    changes: DataFrame,
    run_ts: dt.datetime | Column,
    columns: Sequence[LogColumn] | Mapping[str, T.DataType] | None = None,
) -> DataFrame:
    """Raw-log rows: kept records, metadata stamped with ``run_ts``, images decoded.

    Columns: ``_seq, _event_name, _event_timestamp, _table_name``, the decoded
    attributes (``columns``, or attribute names with their types; by default the
    declared ones), then the zero-padded ingest date ``year, month, day``.  ``run_ts`` may be a column, e.g.
    ``localtimestamp()`` for a per-micro-batch stamp.
    """
    columns = declared_columns(columns) if columns is None or isinstance(columns, Mapping) else columns
    attributes = {c.name: TAG_TYPES[c.tag] for c in columns if c.name == c.attribute}
    others = [c for c in columns if c.name != c.attribute]
    stamp = run_ts if isinstance(run_ts, Column) else ts_literal(run_ts)
    kept = filter_changes(changes).select(
        F.col("seq").alias("_seq"),
        F.col("event_name").alias("_event_name"),
        iso_text(stamp).alias("_event_timestamp"),
        table_name("source_arn").alias("_table_name"),
        parse_image(F.col("new_image"), attributes).alias("_image"),
        *([attribute_tags(F.col("new_image")).alias("_tags")] if others else []),
    )
    return kept.select(
        "_seq",
        "_event_name",
        "_event_timestamp",
        "_table_name",
        *decoded_columns(F.col("_image"), attributes),
        *[decode_tagged(F.col("_tags"), c.attribute, c.tag).alias(c.name) for c in others],
        *partition_parts(stamp),
    )


def attribute_inventory(changes: DataFrame) -> DataFrame:
    """Which attributes and type tags each table's new images carry, and how often.

    Counts every delivered row.  ``decoded`` tells whether the raw layer keeps
    the attribute's value (tags S, N, BOOL, L, NULL) or drops it.
    """
    images = changes.where(F.col("new_image").isNotNull()).select(
        table_name("source_arn").alias("table_name"),
        F.explode(attribute_tags(F.col("new_image"))).alias("attribute", "tagged"),
    )
    tagged = images.select(
        "table_name", "attribute", F.explode(F.map_keys("tagged")).alias("tag")
    )
    counts = tagged.groupBy("table_name", "attribute", "tag").agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("decoded", F.col("tag").isin(*DECODED_TAGS))


def lag_seconds() -> Column:
    """Delivery delay ``arrived_at - created_at`` in fractional seconds."""
    return lag_micros() / F.lit(1_000_000.0)


def lag_micros(later: str = "arrived_at", earlier: str = "created_at") -> Column:
    """``later - earlier`` in microseconds, computed on the zone-free
    interval between the two wall-clock times (no session time zone, so no
    daylight-saving shifts)."""
    delta = F.col(later) - F.col(earlier)
    days, hours, minutes = (F.extract(F.lit(unit), delta).cast("long") for unit in ("DAY", "HOUR", "MINUTE"))
    seconds = F.extract(F.lit("SECOND"), delta)
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("long")


def feed_lag_by_day(changes: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Volume, mean and maximum delay, and late records per table and arrival day."""
    rows = distinct_changes(changes, ["source_arn", "created_at", "arrived_at"]).select(
        table_name("source_arn").alias("table_name"),
        F.to_date("arrived_at").alias("arrival_date"),
        lag_micros().alias("lag_us"),
    )
    grouped = rows.groupBy("table_name", "arrival_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("lag_us").alias("lag_sum"),
        F.max("lag_us").alias("lag_max"),
        F.count_if(F.col("lag_us") > F.lit(int(late_after_s * 1_000_000))).alias("late"),
    )
    return grouped.select(
        "table_name",
        "arrival_date",
        "records",
        (F.col("lag_sum").cast("double") / F.col("records") / F.lit(1_000_000.0)).alias("mean_lag_s"),
        (F.col("lag_max").cast("double") / F.lit(1_000_000.0)).alias("max_lag_s"),
        "late",
    )


def late_records_by_hour(changes: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Distinct changes delivered more than ``late_after_s`` seconds after they
    were made, per table and arrival hour: how many, how many distinct items
    they touch, and the largest delay."""
    rows = distinct_changes(changes, ["source_arn", "keys", "created_at", "arrived_at"]).select(
        table_name("source_arn").alias("table_name"),
        F.date_trunc("hour", F.col("arrived_at")).cast("timestamp_ntz").alias("hour"),
        "keys",
        lag_micros().alias("lag_us"),
    ).where(F.col("lag_us") > F.lit(int(late_after_s * 1_000_000)))
    grouped = rows.groupBy("table_name", "hour").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.count_distinct("keys").alias("items"),
        F.max("lag_us").alias("_max"),
    )
    return grouped.select(
        "table_name", "hour", "late_records", "items", (F.col("_max").cast("double") / F.lit(1_000_000.0)).alias("max_lag_s")
    )


def feed_volume_by_hour(changes: DataFrame) -> DataFrame:
    """Deliveries and distinct changes per table, event type and arrival hour."""
    rows = changes.select(
        table_name("source_arn").alias("table_name"),
        "event_name",
        F.date_trunc("hour", F.col("arrived_at")).cast("timestamp_ntz").alias("hour"),
        "seq",
    )
    return rows.groupBy("table_name", "event_name", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("seq").alias("distinct_records")
    )


def lag_quantiles(
    changes: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay quantiles per table over distinct changes.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so it never gathers a table's delays in one place.  Its
    rank error is at most ``1 / accuracy`` of the group size.
    """
    rows = distinct_changes(changes, ["source_arn", "created_at", "arrived_at"]).select(
        table_name("source_arn").alias("table_name"), lag_seconds().alias("lag_s")
    )
    grouped = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_s", list(quantiles), accuracy).alias("q"),
    )
    return grouped.select(
        "table_name",
        "records",
        *[F.col("q")[i].alias(f"p{_label(q)}_lag_s") for i, q in enumerate(quantiles)],
    )


def _label(q: float) -> str:
    return f"{q * 100:g}".replace(".", "_")


def busiest_keys(changes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequently changed item keys per entity (ties by key bytes).

    The ranking window is filtered to ``rank <= top``, which Spark plans as a
    partial per-partition limit before the shuffle on ``entity``, so at most
    ``top`` candidates per partition and entity cross the network.
    """
    routed = with_routing(distinct_changes(changes, ["source_arn", "keys"])).where(F.col("entity").isNotNull())
    counts = routed.groupBy("entity", F.col("keys").alias("item_key")).agg(
        F.count(F.lit(1)).alias("records")
    )
    order = Window.partitionBy("entity").orderBy(F.desc("records"), F.asc("item_key"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("entity", F.col("rank").cast("int").alias("rank"), "item_key", "records")


def bronze_run_counts(changes: DataFrame) -> DataFrame:
    """What an ingest run reports per table: received, kept, removed, without image."""
    rows = changes.select(
        table_name("source_arn").alias("table_name"),
        "seq",
        is_kept(F.col("event_name"), F.col("new_image")).alias("kept"),
        (F.col("event_name") == "REMOVE").alias("removed"),
        (F.col("event_name").isin(*KEPT_EVENTS) & F.col("new_image").isNull()).alias("no_image"),
    )
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("kept").alias("kept"),
        F.count_if("removed").alias("removed"),
        F.count_if("no_image").alias("no_image"),
        F.count_distinct(F.when(F.col("kept"), F.col("seq"))).alias("distinct_seq_kept"),
    )


def route_summary(changes: DataFrame) -> DataFrame:
    """Records and table names routed to each entity; always one row per entity.

    Table names per entity are a small set (one per source table), so the
    sorted name list is collected within the aggregate.
    """
    spark = changes.sparkSession
    routed = with_routing(changes).where(F.col("entity").isNotNull())
    counts = routed.groupBy("entity").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("table_name")).alias("tables"),
    )
    entities = literal_rows(spark, "entity", ENTITIES)
    # At most one aggregated row per entity: a bounded broadcast.
    joined = entities.join(F.broadcast(counts), "entity", "left")
    return joined.select(
        "entity",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("tables", F.array().cast("array<string>")).alias("tables"),
    )


def image_value(image: Column, attribute: str, tag: str = "S") -> Column:
    """One tagged value of a JSON image (text), without decoding the rest."""
    return F.get_json_object(image, f"$.{attribute}.{tag}")


def status_transitions(changes: DataFrame) -> DataFrame:
    """Order status changes between the old and new images of modify records."""
    modifies = with_routing(changes).where(
        (F.col("event_name") == "MODIFY")
        & F.col("old_image").isNotNull()
        & F.col("new_image").isNotNull()
        & (F.col("entity") == "orders")
    )
    modifies = distinct_changes(
        modifies.select(
            "seq",
            image_value(F.col("old_image"), "Status").alias("_old_status"),
            image_value(F.col("new_image"), "Status").alias("_new_status"),
        ),
        ["_old_status", "_new_status"],
    )
    pairs = modifies.select(
        F.col("_old_status").alias("from_status"), F.col("_new_status").alias("to_status")
    ).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def price_changes(changes: DataFrame) -> DataFrame:
    """Product price changes seen in modify records, with the relative change."""
    modifies = with_routing(changes).where(
        (F.col("event_name") == "MODIFY")
        & F.col("old_image").isNotNull()
        & F.col("new_image").isNotNull()
        & (F.col("entity") == "products")
    )
    prices = distinct_changes(
        modifies.select(
            image_value(F.col("keys"), "ProductID").alias("productid"),
            "seq",
            image_value(F.col("old_image"), "Price", "N").try_cast("double").alias("old_price"),
            image_value(F.col("new_image"), "Price", "N").try_cast("double").alias("new_price"),
        ),
        ["productid", "old_price", "new_price"],
    ).where(
        F.col("old_price").isNotNull()
        & F.col("new_price").isNotNull()
        & (F.col("old_price") != F.col("new_price"))
    )
    return prices.select(
        "productid",
        "seq",
        "old_price",
        "new_price",
        F.when(F.col("old_price") != 0, F.col("new_price") / F.col("old_price") - F.lit(1.0)).alias("change"),
    )


def removed_keys(changes: DataFrame, entity: str, key: str) -> DataFrame:
    """Keys deleted at the source: ``key`` and the largest ``seq`` of its REMOVE records."""
    removes = with_routing(changes).where(
        (F.col("event_name") == "REMOVE") & (F.col("entity") == entity)
    )
    return (
        removes.select(image_value(F.col("keys"), key).alias("key"), "seq")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("seq").alias("removed_seq"))
    )


QUARANTINE_REASONS = ("no_image", "unknown_table", "undecoded_attribute", "bad_number")


def failed_checks() -> Column:
    """Array of the reasons a change record fails validation; empty when it passes.

    * ``no_image``: an insert or modify without a new image;
    * ``unknown_table``: the table name routes to no entity;
    * ``undecoded_attribute``: a top-level attribute with a tag other than
      S, N, BOOL, L or NULL, whose value the raw layer would drop;
    * ``bad_number``: an ``N`` value that is not decimal number text.
    """
    entries = F.map_values(attribute_tags(F.col("new_image")))
    checks = F.array(
        F.when(
            F.col("event_name").isin(*KEPT_EVENTS) & F.col("new_image").isNull(), F.lit("no_image")
        ),
        F.when(entity_of(table_name("source_arn")).isNull(), F.lit("unknown_table")),
        F.when(
            F.exists(
                entries,
                lambda v: F.exists(F.map_keys(v), lambda tag: ~tag.isin(*DECODED_TAGS)),
            ),
            F.lit("undecoded_attribute"),
        ),
        F.when(
            F.exists(
                entries,
                lambda v: F.map_contains_key(v, "N")
                & ~F.coalesce(number_is_valid(v["N"]), F.lit(False)),
            ),
            F.lit("bad_number"),
        ),
    )
    return F.array_compact(checks)


def quarantine_reasons(changes: DataFrame) -> DataFrame:
    """Every failed check of every distinct change: ``seq, reason, table_name``."""
    return split_quarantine(changes)[0]


def split_quarantine(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined reasons (one row per distinct seq and reason) and the passing records.

    Checks are evaluated once per row in a single projection; passing rows
    flow on without a join against the rejects.
    """
    flagged = changes.withColumn("_reasons", failed_checks())
    good = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    bad = distinct_changes(
        flagged.where(F.size("_reasons") > 0).select(
            "seq", "_reasons", table_name("source_arn").alias("table_name")
        ),
        ["_reasons", "table_name"],
    )
    reasons = bad.select("seq", F.explode("_reasons").alias("reason"), "table_name")
    return reasons, good
