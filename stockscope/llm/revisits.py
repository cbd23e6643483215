"""Resolve "304 Not Modified" revisit records in a web archive to their original content.

When a page hasn't changed, the crawler stores only the response headers. The payload comes from the
latest earlier full response for the same URL, provided that both identify the same version.
Validators and headers follow HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.tables import stage_with_row_ids, stage
from stockscope.operators.skew import fan_out_join, null_safe_join

REVISITS_PER_TILE = 1_000

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"
# Payload metadata and hop-by-hop headers, which a revisit must not update.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL = (
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no scheme or host.

    Scheme and host are lowercased. Credentials, the default port, the fragment and tracking
    parameters are dropped, the other parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.rtrim(url), _URL, n) for n in (1, 2, 3, 4)
    )
    origin = F.lower(F.concat(scheme, host))
    origin = F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2")
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.when(
        origin != "", F.concat(origin, F.regexp_replace(path, "^$", "/"), query)
    )


def resolve_revisits(
    records: DataFrame, tile_revisits: int = REVISITS_PER_TILE
) -> DataFrame:
    """Resolve the revisits in the output of ``warc.parse_records``, returning one row for each.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``fetched_at``; ``response_id``
    and ``response_at`` of the latest strictly earlier, untruncated 200 response for that URL; and
    an ``outcome``. Only ``resolved`` rows include that response's ``payload`` and its ``headers``
    as updated by the revisit. The other outcomes are:

    - ``other_profile``: the revisit doesn't use the not-modified profile.
    - ``unplaceable``: its URL or timestamp is null or can't be parsed.
    - ``no_earlier_response``.
    - ``no_validator``: neither ETag nor Last-Modified is present in both records.
    - ``validator_mismatch``: the validators differ. There is no fallback to an older response.

    A revisit is looked up by ``refers_to_uri`` when present. Timestamp ties between responses are
    broken by the highest ``record_id``. Revisits are not deduplicated.

    The lookup shuffles only URLs and timestamps, and payloads are joined last. A payload is much
    larger than a revisit, so each response's revisits are spread across tasks in groups of about
    ``tile_revisits`` to limit skew.
    """
    is_revisit = F.col("record_type") == "revisit"
    is_full_response = (F.col("record_type") == "response") & (F.col("status") == 200)
    uri = F.coalesce(F.when(is_revisit, F.col("refers_to_uri")), "target_uri")
    is_not_modified = F.col("profile").endswith("/server-not-modified")
    captures = records.filter(
        is_revisit | (is_full_response & F.col("truncated").isNull())
    ).select(
        "record_id",
        canonical_url(uri).alias("url"),
        "fetched_at",
        is_revisit.alias("is_revisit"),
        F.coalesce(is_not_modified, F.col("status") == 304, F.lit(False)).alias(
            "not_modified"
        ),
        _lowercase_header_names(F.coalesce("headers", F.array())).alias("headers"),
        F.when(~is_revisit, F.coalesce("payload", F.lit(b""))).alias("payload"),
        F.xxhash64("headers", "payload").alias("fingerprint"),
    )
    captures = stage_with_row_ids(captures, "row")
    responses = captures.filter(~F.col("is_revisit")).select(
        F.col("row").alias("response"),
        F.col("record_id").alias("response_id"),
        F.col("fetched_at").alias("response_at"),
        F.col("headers").alias("stored"),
        "payload",
    )
    revisits = captures.filter("is_revisit").drop("payload")
    latest_responses = _as_of_join_responses(captures)
    revisits = stage(
        null_safe_join(revisits, latest_responses, ["url", "fetched_at"], "left")
    )
    has_response = F.col("response").isNotNull()
    matched_df = fan_out_join(
        revisits.filter(has_response), responses, ["response"], tile_revisits
    )

    is_same_version = _validators_match(F.col("stored"), F.col("headers"))
    outcome = (
        F.when(~F.col("not_modified"), "other_profile")
        .when(F.col("url").isNull() | F.col("fetched_at").isNull(), "unplaceable")
        .when(F.col("response_at").isNull(), "no_earlier_response")
        .when(is_same_version.isNull(), "no_validator")
        .when(is_same_version, "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    unchanged_headers = F.filter(
        "stored", lambda header: ~F.array_contains("updates", header["name"])
    )
    updated_headers = F.filter(
        "headers", lambda header: F.array_contains("updates", header["name"])
    )
    return (
        matched_df.unionByName(revisits.filter(~has_response), allowMissingColumns=True)
        .withColumns(
            {"outcome": outcome, "updates": _updatable_header_names(F.col("headers"))}
        )
        .select(
            *(
                "record_id",
                "url",
                "fetched_at",
                "outcome",
                "response_id",
                "response_at",
            ),
            F.when(is_resolved, F.concat(unchanged_headers, updated_headers)).alias(
                "headers"
            ),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def describe_revisits(resolved_df: DataFrame) -> DataFrame:
    """Summarize ``resolve_revisits`` output with headers as text and payload sizes and digests."""
    header_lines = F.transform(
        "headers", lambda field: F.concat_ws(": ", field["name"], field["value"])
    )
    return resolved_df.select(
        *("record_id", "url", "fetched_at", "outcome", "response_id", "response_at"),
        F.array_join(header_lines, "\n").alias("headers"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def _as_of_join_responses(captures: DataFrame) -> DataFrame:
    """Return the row ID of the latest earlier ``response`` for each ``url`` and ``fetched_at``.

    One URL may account for much of the archive, so its timeline is range-partitioned instead of
    sorted in a single task. The latest response from earlier partitions is carried forward.
    """
    key_cols = ("url", "fetched_at")
    response = F.struct("fetched_at", "record_id", "fingerprint", "row")
    timeline = stage(
        captures.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.max(F.when(~F.col("is_revisit"), response)).alias("response"))
        .repartitionByRange(*key_cols)
        .withColumn("range", F.spark_partition_id())
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    carry_forward_df = (
        timeline.groupBy("url", "range")
        .agg(F.max("response").alias("response"))
        .select("url", "range", get_previous_response("range", "url").alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    latest_response = F.coalesce(
        get_previous_response("fetched_at", "url", "range"), "carried"
    )
    return timeline.join(carry_forward_df, ["url", "range"], "left").select(
        *key_cols, latest_response["row"].alias("response")
    )


def _lowercase_header_names(headers: Column) -> Column:
    named_headers = F.filter(headers, lambda header: header["name"].isNotNull())
    return F.transform(
        named_headers, lambda header: header.withField("name", F.lower(header["name"]))
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _validators_match(stored: Column, incoming: Column) -> Column:
    """Return whether the cache validators match, or null if there are none to compare.

    ETags take precedence when both sides have one. A weak ETag in the revisit matches the weak or
    strong form of the same tag, while a strong ETag requires an exact match.
    """
    old_etag, new_etag = (
        F.get(_header_values(headers, "etag"), 0) for headers in (stored, incoming)
    )
    old_date, new_date = (
        F.get(_header_values(side, "last-modified"), 0) for side in (stored, incoming)
    )
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    return F.coalesce(etags_match, new_date == old_date)


def _updatable_header_names(headers: Column) -> Column:
    """Return the names of the revisit headers that may be upserted into the stored headers."""
    hop_by_hop_names = F.split(
        F.lower(F.array_join(_header_values(headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    return F.array_except(headers["name"], excluded_names)
