"""Recovering quarantined records whose key names are misspelt.

A message goes to quarantine if its keys are not exactly those of a kind. Where they
differ only in accents, case or surrounding white space, it is clear what was meant, so
the record is landed under the right names and leaves the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.messages import decoded_text, json_members
from campus_analytics.functions.names import plain_name
from campus_analytics.operators.routing import UNROUTED
from campus_analytics.schemas import KINDS, PROVENANCE
from campus_analytics.sources.raw_zone import land_raw_csv, raw_files, read_raw_csv
from campus_analytics.streaming.ingest import read_quarantine, take_out_of_quarantine
from campus_analytics.workspace import saved

BATCH = "recovered"


def misspelt_records(rejected: DataFrame) -> DataFrame:
    """Fields of every record among quarantined messages that holds all keys of a kind but for their spelling.

    One row per message, kind and wire name. A kind is not recovered from a message in which
    different keys match one of its names, as it is unclear which was meant. Extra keys are dropped.
    """
    members = F.transform(
        json_members(decoded_text(F.col("value"))),
        lambda m: F.struct(plain_name(m["key"]).alias("name"), m["key"].alias("key"), m["value"].alias("value")),
    )
    objects = rejected.where(F.col("reason") == UNROUTED).select("partition", "offset", members.alias("members")).where("members is not null")

    def fields(kind: str) -> Column:
        def field(wire: str) -> Column:
            found = F.filter("members", lambda m: m["name"] == plain_name(F.lit(wire)))
            clear = F.size(F.array_distinct(F.transform(found, lambda m: m["key"]))) == 1
            # Of a repeated key the last value counts, as for every reader of JSON.
            return F.when(clear, F.struct(F.lit(kind).alias("kind"), F.lit(wire).alias("field"), F.get(found, F.size(found) - 1)["value"].alias("value")))

        made = F.array(*[field(f.wire) for f in KINDS[kind]])
        return F.when(~F.exists(made, lambda f: f.isNull()), made)

    by_kind = F.filter(F.array(*[fields(kind) for kind in KINDS]), lambda f: f.isNotNull())
    return objects.select("partition", "offset", F.inline(F.flatten(by_kind)))


def recover_misspelt_messages(spark: SparkSession, raw_root: str, quarantine_root: str) -> DataFrame:
    """Land what ``misspelt_records`` finds in the quarantine, take it out there, and return it.

    Records that an interrupted run has landed already are not landed again.
    """
    records = saved(misspelt_records(read_quarantine(spark, quarantine_root)))
    positions = records.select(*PROVENANCE).distinct()
    if positions.isEmpty():
        return records
    # A later run finds other messages, so its batch has another name.
    tag = f"{BATCH}-{positions.agg(F.hex(F.sum(F.xxhash64(*PROVENANCE).bitwiseAND(2**32 - 1)))).first()[0]}"
    for kind, spec in KINDS.items():
        earlier = raw_files(spark, raw_root, kind).where(F.col("file").contains(f"/batch={BATCH}-") & ~F.col("file").contains(f"/batch={tag}/"))
        landed = read_raw_csv(spark, raw_root, kind, spec, files=earlier).select(*PROVENANCE)
        of_kind = records.where(F.col("kind") == kind).join(landed, list(PROVENANCE), "left_anti")
        columns = [F.max(F.when(F.col("field") == f.wire, F.col("value"))).alias(f.wire) for f in spec]
        rows = of_kind.groupBy(*PROVENANCE).agg(*columns)
        land_raw_csv(rows.select(*[f"`{f.wire}`" for f in spec], *PROVENANCE), raw_root, kind, tag)
    take_out_of_quarantine(positions, quarantine_root)
    return records
