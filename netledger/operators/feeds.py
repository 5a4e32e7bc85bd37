"""Records from non-scanner discovery feeds (inventory, cloud, endpoint, manual).

Bodies are JSON text. They are checked as parsed JSON (Variant) *before* typing,
because typed parsing silently drops unknown keys and coerces types; only records
that pass are read with the observation schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions import taxonomy as tx
from netledger.functions.binding import let
from netledger.operators.observations import OBS_COLUMNS, SERVICE_TYPE, canonicalize, quarantine_rows, validate

# Keys the observation schema allows, per object.
TOP_KEYS = ["schema_version", "observation_id", "run_id", "tenant_ref", "zone_ref", "shard_id", "observed_at",
            "ingested_at", "source", "subject", "reachability", "services", "os_guess", "labels", "evidence",
            "errors"]
SOURCE_KEYS = ["kind", "name", "version", "adapter"]
SUBJECT_KEYS = ["names", "addresses"]
ADDRESS_KEYS = ["ip", "mac", "interface_name", "network"]
SERVICE_KEYS = ["protocol", "port", "state", "service_name", "product", "version", "cpe", "banner", "tls"]
OS_KEYS = ["name", "accuracy"]

STRING_FIELDS = {
    "top": ["schema_version", "observation_id", "run_id", "tenant_ref", "zone_ref", "shard_id", "observed_at",
            "ingested_at"],
    "source": ["kind", "name", "version"],
    "address": ["ip", "mac", "interface_name", "network"],
    "service": ["protocol", "state", "service_name", "product", "version", "banner"],
    "os": ["name"],
}

FEED_SCHEMA = (
    "schema_version string, observation_id string, run_id string, shard_id string, observed_at string, "
    "source struct<kind:string, name:string, version:string>, "
    "subject struct<names:array<string>, addresses:array<struct<ip:string, mac:string, interface_name:string, "
    "network:string>>>, labels map<string,string>, os_guess struct<name:string, accuracy:double>, "
    f"services {SERVICE_TYPE}, reachability struct<reachable:boolean, reason:string, rtt_ms:double>"
)


def _get(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _object_checks(obj: Column, where: Column | str, allowed: list[str], strings: list[str],
                   nullable: tuple[str, ...] = ()) -> Column:
    """Unknown keys, explicit nulls and non-string text fields of one JSON object."""
    where = F.lit(where) if isinstance(where, str) else where
    fields = F.coalesce(F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>")),
                        F.array().cast("array<struct<key:string,value:variant>>"))

    def problem(field: Column) -> Column:
        key, value = field["key"], field["value"]
        kind = F.when(~key.isin(allowed), F.lit(":unknown"))
        kind = kind.when(F.is_variant_null(value), F.when(~key.isin(list(nullable)), F.lit(":null")))
        if strings:
            kind = kind.when(key.isin(strings), F.when(_type(value) != "STRING", F.lit(":type")))
        return F.concat(where, F.lit("/"), key, kind)

    return F.array_compact(F.transform(fields, problem))


def _is_object(v: Column) -> Column:
    return _type(v).startswith("OBJECT")


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _holds_null(v: Column) -> Column:
    """Whether an object or array holds a JSON null at any depth."""
    bare = F.regexp_replace(F.regexp_replace(F.to_json(v), r"\\.", ""), r'"[^"]*"', '""')
    return _present(v) & bare.contains("null")


def json_record_errors(body: Column) -> Column:
    """Problems of a raw JSON observation body; an unparseable body or non-object is one problem.

    The body is parsed once; each checked object is extracted once and bound. Most records are
    found sound by their type alone.
    """
    return let(F.try_parse_json(body), lambda v: F.when(_surely_sound(body, v), F.array().cast("array<string>"))
               .otherwise(_variant_errors(v)))


def _one_of(keys: list[str], *more: str) -> str:
    """A pattern for an object's type that has text fields named in ``keys`` and fields like ``more``."""
    field = "(?:" + "|".join([*keys, *more]) + ")"
    return f"OBJECT<{field}(?:, {field})*>"


# The type of a record without problems, where text fields stand without their type. Rarer fields
# that are allowed as well are left to the full check.
SOUND_TYPE = "^" + _one_of(
    STRING_FIELDS["top"], r"labels: OBJECT<[\w, ]*+>", "source: " + _one_of(STRING_FIELDS["source"]),
    r"os_guess: " + _one_of(STRING_FIELDS["os"], r"accuracy: (?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"),
    "services: ARRAY<" + _one_of(STRING_FIELDS["service"], "port: BIGINT", "cpe: ARRAY<STRING>") + ">",
    r"subject: OBJECT<(?:addresses: ARRAY<" + _one_of(STRING_FIELDS["address"]) + ">)?(?:, )?(?:names: ARRAY<STRING>)?>") + "$"


def _surely_sound(body: Column, v: Column) -> Column:
    """Whether a record has no problem, as far as its type as a whole shows it.

    The type lists every key at every depth. Items of an array share one type, which leaves out
    nulls only, so text with the word null is not judged here.
    """
    return (~body.contains("null") & (F.try_variant_get(v, "$.schema_version", "string") == tx.SCHEMA_VERSION)
            & F.replace(_type(v), F.lit(": STRING"), F.lit("")).rlike(SOUND_TYPE))


def _variant_errors(v: Column) -> Column:
    parts = F.struct(
        _get(v, "source").alias("src"), _get(v, "subject").alias("subj"), _get(v, "os_guess").alias("osg"),
        _get(v, "labels").alias("labels"), _get(v, "services").alias("services_v"),
        F.try_variant_get(v, "$.subject.names", "array<variant>").alias("name_items"),
        F.try_variant_get(v, "$.subject.addresses", "array<variant>").alias("addresses"),
        F.try_variant_get(v, "$.services", "array<variant>").alias("services"),
        F.try_variant_get(v, "$.labels", "map<string,variant>").alias("label_values"),
    )
    return F.when(v.isNull(), F.array(F.lit("/:unparseable"))) \
            .when(~_type(v).startswith("OBJECT"), F.array(F.lit("/:type"))) \
            .otherwise(let(parts, lambda p: _object_errors(v, p)))


def _object_errors(v: Column, p: Column) -> Column:
    src, subj, osg, labels = p["src"], p["subj"], p["osg"], p["labels"]
    names = _get(subj, "names")
    addresses, services, name_items, label_values = p["addresses"], p["services"], p["name_items"], p["label_values"]

    def wrong(cond: Column, message: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(message))

    version = _get(v, "schema_version")
    shape = F.array_compact(F.array(
        wrong(F.try_variant_get(v, "$.schema_version", "string").isNull()
              | (_type(version) != "STRING")
              | (F.try_variant_get(v, "$.schema_version", "string") != tx.SCHEMA_VERSION), "/schema_version:const"),
        wrong(_present(src) & ~_is_object(src), "/source:type"),
        wrong(_present(subj) & ~_is_object(subj), "/subject:type"),
        wrong(_present(names) & ~_type(names).startswith("ARRAY"), "/subject/names:type"),
        wrong(_present(_get(subj, "addresses")) & ~_type(_get(subj, "addresses")).startswith("ARRAY"),
              "/subject/addresses:type"),
        wrong(_present(p["services_v"]) & ~_type(p["services_v"]).startswith("ARRAY"), "/services:type"),
        wrong(_present(osg) & ~_is_object(osg), "/os_guess:type"),
        wrong(_present(_get(osg, "accuracy"))
              & ~(_type(_get(osg, "accuracy")).isin("BIGINT", "DOUBLE", "FLOAT")
                  | _type(_get(osg, "accuracy")).startswith("DECIMAL")), "/os_guess/accuracy:type"),
        wrong(_present(labels) & ~_is_object(labels), "/labels:type"),
        *[wrong(_holds_null(_get(v, key)), f"/{key}:nested null") for key in ("reachability", "evidence", "errors")],
        wrong(_holds_null(_get(src, "adapter")), "/source/adapter:nested null"),
    ))
    name_errors = F.transform(
        F.filter(F.coalesce(name_items, F.array().cast("array<variant>")), lambda n: _type(n) != "STRING"),
        lambda n: F.when(F.is_variant_null(n), F.lit("/subject/names:null")).otherwise(F.lit("/subject/names:type")))
    label_errors = F.transform(
        F.filter(F.coalesce(F.map_values(label_values), F.array().cast("array<variant>")),
                 lambda x: _present(x) & (_type(x) != "STRING")),
        lambda x: F.lit("/labels:type"))
    address_errors = F.flatten(F.transform(
        F.coalesce(addresses, F.array().cast("array<variant>")),
        lambda a, i: F.when(F.is_variant_null(a), F.array(F.lit("/subject/addresses:null")))
        .when(~_is_object(a), F.array(F.lit("/subject/addresses:type")))
        .otherwise(_object_checks(a, F.format_string("/subject/addresses/%d", i), ADDRESS_KEYS,
                                  STRING_FIELDS["address"]))))

    def service_checks(s, i):
        where = F.format_string("/services/%d", i)
        port = _get(s, "port")
        port_bad = _present(port) & ~((_type(port) == "BIGINT") | _type(port).rlike(r"^DECIMAL\(\d+,0\)$"))
        cpe = _get(s, "cpe")
        cpe_bad = _present(cpe) & ~_type(cpe).startswith("ARRAY")
        return F.concat(
            _object_checks(s, where, SERVICE_KEYS, STRING_FIELDS["service"], nullable=("tls",)),
            F.array_compact(F.array(F.when(port_bad, F.concat(where, F.lit("/port:type"))),
                                    F.when(cpe_bad, F.concat(where, F.lit("/cpe:type"))),
                                    F.when(_holds_null(cpe), F.concat(where, F.lit("/cpe:nested null"))))))

    service_errors = F.flatten(F.transform(
        F.coalesce(services, F.array().cast("array<variant>")),
        lambda s, i: F.when(F.is_variant_null(s), F.array(F.lit("/services:null")))
        .when(~_is_object(s), F.array(F.lit("/services:type")))
        .otherwise(service_checks(s, i))))

    top = _object_checks(v, "", TOP_KEYS, STRING_FIELDS["top"])
    nested = F.concat(
        F.when(_is_object(src), _object_checks(src, "/source", SOURCE_KEYS, STRING_FIELDS["source"]))
        .otherwise(F.array().cast("array<string>")),
        F.when(_is_object(subj), _object_checks(subj, "/subject", SUBJECT_KEYS, []))
        .otherwise(F.array().cast("array<string>")),
        F.when(_is_object(osg), _object_checks(osg, "/os_guess", OS_KEYS, STRING_FIELDS["os"]))
        .otherwise(F.array().cast("array<string>")),
    )
    return F.array_sort(F.concat(shape, top, nested, name_errors, label_errors, address_errors, service_errors))


def check_json_records(source_records: DataFrame) -> DataFrame:
    """Per record: whether the raw body passes the pre-typing checks, and how many it breaks."""
    c = source_records.select("record_id", json_record_errors(F.col("body")).alias("errors"))
    return c.select("record_id", (F.size("errors") == 0).alias("passes"), F.size("errors").alias("problems"),
                    "errors")


def check_records(source_records: DataFrame) -> DataFrame:
    """Every record with its pre-typing ``errors`` and, where there are none, its typed body ``b``.

    The body is checked and typed in one pass and then kept for failing records only. Callers that split the
    result into valid and quarantined rows should store it first (see
    ``Inventory.feed_checked``): a filter on ``errors`` would otherwise be pushed into
    each branch's scan and the check would run once per branch.
    """
    checked = source_records.withColumn("errors", json_record_errors(F.col("body")))
    typed = checked.withColumn("b", F.when(F.size("errors") == 0, F.from_json("body", FEED_SCHEMA)))
    return typed.withColumn("body", F.when(F.size("errors") > 0, F.col("body")))


def adapt_source_records(typed: DataFrame) -> DataFrame:
    """Feed records in the observation shape (uncleaned)."""
    services = F.transform(F.coalesce("b.services", F.array().cast(SERVICE_TYPE)),
                           lambda s: s.withField("cpe", F.coalesce(s["cpe"], F.array().cast("array<string>"))))
    return typed.select(
        "tenant_ref", "zone_ref", F.col("b.observation_id").alias("observation_id"),
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("string").alias("shard_id"),
        F.lit(None).cast("string").alias("artifact_id"), F.lit(None).cast("bigint").alias("artifact_seq"),
        "record_id", F.col("b.observed_at").try_cast("timestamp").alias("observed_at"),
        F.coalesce("b.source.kind", "source_kind").alias("source_kind"),
        F.coalesce("b.source.name", "source_name").alias("source_name"),
        F.col("b.subject.names").alias("names"),
        F.transform("b.subject.addresses", lambda a: F.struct(a["ip"].alias("ip"), a["mac"].alias("mac")))
        .alias("addresses"),
        services.alias("services"),
        F.col("b.labels").alias("labels"),
        F.col("b.os_guess.name").alias("os_name"), F.col("b.os_guess.accuracy").alias("os_accuracy"),
        F.col("b.reachability.rtt_ms").alias("rtt_ms"), F.col("b.reachability.reachable").alias("reachable"),
        F.col("b.reachability.reason").alias("reason"),
        F.flatten(F.transform(services, lambda s: s["cpe"])).alias("cpes"),
        F.lit(None).cast("string").alias("raw_uri"), F.lit("feed").alias("origin"),
        F.lit(True).alias("ports_ok"),
        "received_at",
    )


def adapted_summary(adapted: DataFrame) -> DataFrame:
    return adapted.select(
        "record_id", "observation_id", "tenant_ref", "zone_ref", "source_kind", "source_name", "observed_at",
        "names", F.array_sort(F.coalesce(F.map_keys("labels"), F.array().cast("array<string>"))).alias("label_keys"),
        "os_name", "os_accuracy", F.size("services").alias("service_count"))


def first_received(adapted: DataFrame, copies: str | None = None) -> DataFrame:
    """The earliest received record of each observation (ties: smaller record_id), and how often
    it came, if ``copies`` names a column for that. Records without an observation id all stay."""
    cols = [c for c in adapted.columns if c not in ("tenant_ref", "zone_ref", "observation_id")]
    kept = (adapted.filter(F.col("observation_id").isNotNull()).groupBy("tenant_ref", "zone_ref", "observation_id")
            .agg(F.min_by(F.struct(*cols), F.struct("received_at", "record_id")).alias("k"), F.count(F.lit(1)).alias("_copies"))
            .select("tenant_ref", "zone_ref", "observation_id", "k.*", "_copies"))
    unkeyed = adapted.filter(F.col("observation_id").isNull()).withColumn("_copies", F.lit(1).cast("bigint"))
    both = kept.unionByName(unkeyed)
    return both.withColumnRenamed("_copies", copies) if copies else both.drop("_copies")


def ingest_source_records(checked: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda observed: observed
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid canonical feed observations, quarantine rows, and the dropped re-sent copies.

    ``checked`` is the output of ``check_records``. Re-sent copies (same scope and
    observation id) keep only the earliest received row (ties: smaller record_id); the
    rest are dropped silently. The choice is an aggregate with a partial (map-side)
    phase, so a hot device's many copies collapse before the shuffle. ``keep`` may store the
    validated observations before they are split, and add columns.
    """
    failed = checked.filter(F.size("errors") > 0)
    failed_q = quarantine_rows(
        failed.withColumn("run_id", F.lit(None).cast("string")).withColumn("shard_id", F.lit(None).cast("string")),
        "normalize_validate", tx.OBSERVATION_INVALID, F.col("errors"), F.lit(None).cast("string"),
        F.struct("record_id", "received_at", "source_kind", "source_name", "device_ref", "body"), F.col("record_id"))
    adapted = adapt_source_records(checked.filter(F.size("errors") == 0).drop("errors"))
    candidates = first_received(adapted, "copies")
    dropped = candidates.select("tenant_ref", "zone_ref", "observation_id", (F.col("copies") - 1).alias("dropped"))
    checked_obs = keep(validate(canonicalize(candidates.drop("copies", "received_at"))))
    valid = checked_obs.filter(F.size("errors") == 0).drop("errors")
    invalid_q = quarantine_rows(
        checked_obs.filter(F.size("errors") > 0), "normalize_validate", tx.OBSERVATION_INVALID, F.col("errors"),
        F.lit(None).cast("string"), F.struct(*OBS_COLUMNS),
        F.col("record_id"))
    return valid, failed_q.unionByName(invalid_q), dropped


def ingested_summary(valid: DataFrame) -> DataFrame:
    first = F.get(F.col("addresses"), 0)
    return valid.select("tenant_ref", "zone_ref", "observation_id", "record_id", "source_kind", "observed_at",
                        "names", first["ip"].alias("ip"), first["mac"].alias("mac"),
                        F.size(F.coalesce(F.map_keys("labels"), F.array())).alias("label_count"))
