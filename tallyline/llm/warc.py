"""Resolve not-modified revisit records in a web archive to their original responses.

When a server returns 304, a crawler stores a revisit record without a payload (WARC 1.1, section 6.7.3).
Its content comes from the latest earlier full response for the same URL, provided their validators match.
The 304 headers then update the stored headers, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    instr,
    lit,
    lower,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from tallyline.llm.frames import materialize_lookup, with_preceding_max
from tallyline.operators.reshape import with_columns_evaluated_once
from tallyline.operators.skew import salted_join
from tallyline.sources.scratch import materialize

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z_]*|dclid|fbclid|gclid|mc_cid|mc_eid|msclkid)(=|$)"
)
_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_HEADER_TERMINATOR = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from a directory or glob and parse them with `parse_records`.

    Files are streamed, and uncompressed files are split across tasks. Records are delimited by a blank line
    followed by a version line, so a record whose payload is itself a WARC file is truncated and split up.
    """
    records = spark.read.text(
        path, lineSep=_HEADER_TERMINATOR + _VERSION_PREFIX, recursiveFileLookup=True
    )
    return parse_records(records, "value")


def parse_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse one uncompressed WARC record per row into the capture schema used by `resolve_revisits`.

    The columns are ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``, ``is_truncated``,
    the HTTP ``status``, the HTTP ``headers`` as an array of lowercase ``name`` and ``value``, and the raw
    ``payload``. Fields missing from a null, empty or malformed record are null. A record shorter than its
    declared length is marked as truncated. Other input columns are ignored.
    """
    warc = _split_message(
        records.select(col(record_column).cast("binary").alias("message"))
    )
    headers = col("headers")
    length = get_header(headers, "content-length").try_cast("int")
    is_complete = get_header(headers, "warc-truncated").isNull() & (
        F.length("body") >= length
    )
    envelopes = warc.select(
        get_header(headers, "warc-record-id").alias("record_id"),
        lower(get_header(headers, "warc-type")).alias("record_type"),
        btrim(get_header(headers, "warc-target-uri"), lit("<>")).alias("url"),
        get_header(headers, "warc-date").try_cast("timestamp").alias("fetched_at"),
        get_header(headers, "warc-profile").alias("profile"),
        (~is_complete.eqNullSafe(True)).alias("is_truncated"),
        substring("body", 1, length).alias("message"),
    )
    status = (
        regexp_extract("start_line", r"^HTTP/\S+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status")
    )
    return _split_message(envelopes).select(
        *envelopes.columns[:-1], status, "headers", col("body").alias("payload")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``captures``, the output of `parse_records`.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``; the ``response_id``
    and ``response_at`` of the latest strictly earlier untruncated 200 response; and an ``outcome``:

    - ``validated``: the ETags match or, if either is missing, the Last-Modified dates match.
    - ``unvalidated``: the two records have no validator type in common.
    - ``mismatch``: the validators differ, so the version the server referred to was not archived.
    - ``orphan``: there is no such response, or the revisit has no URL or no timestamp.

    The first two outcomes include the merged ``headers`` and the response's full ``payload``; both are null
    otherwise. Timestamp ties go to the response with the largest id. Responses are deduplicated, but
    duplicate revisits each produce a row. Other columns are ignored, and empty input returns no rows.

    The input may be arbitrarily skewed by URL: a URL's history is split across tasks, and payloads are
    excluded from that sort.
    """
    canonicalized = captures.withColumn("canonical_url", canonical_url(col("url")))
    has_url_and_time = col("canonical_url").isNotNull() & col("fetched_at").isNotNull()
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~col("is_truncated").eqNullSafe(True)
    )
    is_revisit = (col("record_type") == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    dedup_key = concat_ws(
        " ",
        "url",
        unix_micros("fetched_at"),
        "record_id",
        xxhash64("headers", "payload"),
    )
    version = unhex(md5(dedup_key)).alias("version")

    response_ref = struct(
        col("fetched_at").alias("response_at"),
        col("record_id").alias("response_id"),
        version,
    )
    events = canonicalized.filter(is_revisit | is_full_response).select(
        "canonical_url",
        "fetched_at",
        when(is_full_response & has_url_and_time, response_ref).alias("offer"),
        when(is_revisit, struct("record_id", "url", "headers")).alias("revisit"),
        (col("record_type") == "response").alias("is_response"),
    )
    # Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
    history = with_preceding_max(
        materialize(events), "canonical_url", ["fetched_at", "is_response"], "offer"
    )
    revisits = history.filter(~col("is_response")).select(
        "revisit.*", "canonical_url", "fetched_at", "preceding.*"
    )
    # The join derives its salt from row content, so add a unique id to spread duplicate revisits across partitions.
    revisits = materialize(revisits.withColumn("serial", monotonically_increasing_id()))

    matched = revisits.filter(col("version").isNotNull())
    responses = captures.filter(is_full_response).select(
        version, col("headers").alias("stored"), "payload"
    )
    referenced_versions = materialize_lookup(matched.select("version").distinct())
    referenced_responses = responses.dropDuplicates(["version"]).join(
        referenced_versions, "version", "left_semi"
    )
    joined = salted_join(matched, referenced_responses, "version", "left")
    orphans = revisits.filter(col("version").isNull())
    return _evaluate_revisits(joined.unionByName(orphans, allowMissingColumns=True))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL for comparing captures, or null if it has no host.

    Strips the scheme, user info, ``www.``, port 80 or 443, fragment and tracking parameters. The host is
    lowercased, an empty path becomes a slash, and the remaining query parameters are sorted.
    """
    host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    canonical_host = regexp_substr(
        regexp_replace(lower(host), r"^www\.|\.?(:80|:443|:)?$", ""), lit(".+")
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_query = regexp_replace(
        array_join(sort_array(query_params), "&"), "^(?=.)", "?"
    )
    return concat(canonical_host, regexp_replace(path, "^$", "/"), canonical_query)


def get_header(headers: Column, name: str) -> Column:
    """Return the first non-empty value of a header, or null. ``name`` must be lowercase."""
    return get(
        F.filter(
            headers, lambda field: (field["name"] == name) & (field["value"] != "")
        ),
        0,
    )["value"]


def _evaluate_revisits(pairs: DataFrame) -> DataFrame:
    """Compute each revisit's outcome and content from its ``headers`` and its response's ``stored`` headers."""
    new_headers, stored_headers = (
        coalesce(col(name), array()) for name in ("headers", "stored")
    )
    new_etag = get_header(new_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    # A weak ETag also validates a stored strong ETag with the same value, but not vice versa.
    etags_match = (new_etag == stored_etag) | (
        new_etag == concat(lit("W/"), stored_etag)
    )
    validators_match = coalesce(
        etags_match,
        get_header(new_headers, "last-modified")
        == get_header(stored_headers, "last-modified"),
    )
    validation = create_map(lit(True), lit("validated"), lit(False), lit("mismatch"))[
        validators_match
    ]
    outcome = when(col("version").isNull(), "orphan").otherwise(
        coalesce(validation, lit("unvalidated"))
    )

    hop_by_hop = split(
        lower(coalesce(get_header(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )
    protected = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
    evaluated = with_columns_evaluated_once(pairs, outcome=outcome, protected=protected)
    evaluated = with_columns_evaluated_once(
        evaluated,
        updates=F.filter(
            new_headers, lambda field: ~array_contains("protected", field["name"])
        ),
    )
    merged = concat(
        F.filter(
            stored_headers, lambda field: ~array_contains("updates.name", field["name"])
        ),
        "updates",
    )

    is_resolved = col("outcome").isin("validated", "unvalidated")
    content = when(is_resolved, merged).alias("headers"), when(
        is_resolved, col("payload")
    ).alias("payload")
    return evaluated.select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        "response_id",
        "response_at",
        "outcome",
        *content
    )


def _split_message(df: DataFrame) -> DataFrame:
    """Replace a binary WARC or HTTP ``message`` column with its ``start_line``, ``headers`` and ``body``."""
    # Casting and searching preserve the raw bytes, even if they are not valid UTF-8.
    head = substring_index(col("message").cast("string"), _HEADER_TERMINATOR, 1)
    lines = split(regexp_replace(make_valid_utf8("head"), r"\r\n[ \t]+", " "), "\r\n")
    lines_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, head=head), lines=lines
    )

    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(trim(name)).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    headers = transform(
        F.filter("lines", lambda line, index: (index > 0) & line.contains(":")),
        parse_header,
    )
    body = substr("message", octet_length("head") + len(_HEADER_TERMINATOR) + 1)
    parsed = with_columns_evaluated_once(
        lines_df, start_line=get("lines", 0), headers=headers
    )
    return parsed.withColumn("body", body).drop("message", "head", "lines")
