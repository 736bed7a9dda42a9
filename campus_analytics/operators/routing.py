"""Validation, quarantine and routing of topic messages.

Each message is judged once: 'malformed' if it is not valid UTF-8 JSON,
'unrouted' if it is valid but not an object holding every key of some kind,
else 'routed'. A routed message is routed to every kind whose keys it holds.
A kind's field values are extracted, after the kind filter, by one JSON parse
into a struct of strings: string values give their decoded content, other
values their JSON text digit for digit, and extra keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions.messages import decoded_text, field_text, is_valid_json, json_fields, kind_flags, needs_marks, object_keys
from campus_analytics.schemas import KINDS

MALFORMED, UNROUTED, ROUTED = "malformed", "unrouted", "routed"


def judge_messages(messages: DataFrame) -> DataFrame:
    """Messages with text, one flag per kind, the verdict and the matched kinds."""
    text = decoded_text(F.col("value"))
    with_text = messages.withColumn("text", text).withColumn("_valid", is_valid_json(F.col("text")))
    # A column of its own, so that the keys are read once for all kinds.
    with_keys = with_text.withColumn("_keys", F.when(F.col("_valid"), object_keys(F.col("text"))))
    judged = with_keys.withColumns({f"is_{kind}": flag for kind, flag in kind_flags(F.col("_keys")).items()}).drop("_keys")
    any_kind = None
    for kind in KINDS:
        c = F.col(f"is_{kind}")
        any_kind = c if any_kind is None else (any_kind | c)
    kinds = F.concat_ws(",", *[F.when(F.col(f"is_{k}"), F.lit(k)) for k in KINDS])
    return judged.withColumns(
        {
            "verdict": F.when(~F.col("_valid"), MALFORMED).when(any_kind, ROUTED).otherwise(UNROUTED),
            "kinds": F.when(any_kind, kinds),
        }
    )


def judge_for_reuse(messages: DataFrame) -> DataFrame:
    """Judged messages to be kept in memory: of each only the text if it is routed, else only the raw value."""
    judged = judge_messages(messages.select("partition", "offset", "timestamp", "value"))
    routed = F.col("verdict") == ROUTED
    return judged.withColumns({"text": F.when(routed, F.col("text")), "value": F.when(~routed, F.col("value"))})


def validate_messages(messages: DataFrame) -> DataFrame:
    return judge_messages(messages).select("partition", "offset", "verdict", "kinds")


def quarantine(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("verdict") != ROUTED).select(
        "partition", "offset", "timestamp", "value", F.col("verdict").alias("reason")
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be landed, raw bytes unchanged, with the reason."""
    return quarantine(judge_messages(messages))


def routed_fields(
    judged: DataFrame, kind: str, names: str = "curated", position: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Records of one kind from judged messages: position, then each field as text.

    ``names`` picks the column names: 'curated' names or 'wire' names.
    """
    spec = KINDS[kind]
    marked = F.col("_marked")
    parsed = judged.where(F.col(f"is_{kind}")).select(*position, "text", needs_marks(F.col("text")).alias("_marked")).select(
        *position, "_marked", json_fields(F.col("text"), [f.wire for f in spec], marked).alias("_fields")
    )
    cols = [field_text(F.col("_fields"), f.wire, marked).alias(f.name if names == "curated" else f.wire) for f in spec]
    return parsed.select(*position, *cols)


def route(messages: DataFrame, kind: str) -> DataFrame:
    return routed_fields(judge_messages(messages), kind)


def route_students(messages: DataFrame) -> DataFrame:
    return route(messages, "student")


def route_subjects(messages: DataFrame) -> DataFrame:
    return route(messages, "subject")


def route_enrolments(messages: DataFrame) -> DataFrame:
    return route(messages, "enrolment")


def route_activities(messages: DataFrame) -> DataFrame:
    return route(messages, "activity")


def kind_counts(judged: DataFrame) -> DataFrame:
    """One row per message and category: each matched kind, or the rejection reason."""
    categories = F.when(
        F.col("verdict") == ROUTED,
        F.filter(F.array(*[F.when(F.col(f"is_{k}"), F.lit(k)) for k in KINDS]), lambda c: c.isNotNull()),
    ).otherwise(F.array(F.col("verdict")))
    return judged.select(F.explode(categories).alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("messages")
    )
