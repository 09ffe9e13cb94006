"""Incremental secret scanning of all stored file versions, using only Spark built-in functions.

A text is identified by its SHA-256 (`blob`), and a rule by a hash of its definition (`version`). A
ledger records which rule versions have scanned which blobs, along with the findings. Each run scans
only the pairs missing from the ledger, so unchanged and duplicate files are only hashed, and only
new or modified rules run on previously scanned blobs.

The ledger is an append-only Parquet directory that stores offsets, never secret values. Rows are
self-contained and duplicates are ignored, so interrupted or concurrent runs can't corrupt it.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.columns import salted_lookup_join, compute_salt, sanitize_text
from pricetrail.operators.joins import bloom_might_contain
from pricetrail.sources.files import Location
from pricetrail.sources.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that captures `group` from leftmost, non-overlapping matches of a Java `pattern`.

    The capture group must end where the match ends. Matches whose group is shorter than
    `min_length` are dropped, and their text is not rescanned. With `whole_match`, the reported span
    covers the entire match, including any prefix before the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, AWS access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private keys, passwords in URLs and JSON Web Tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
)

# In reports, an assignment's span includes the name. Redaction masks only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)

REDACTION_PLACEHOLDER = "[REDACTED]"

_FINDINGS_TYPE = "array<struct<version: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = {
    "blob": "binary",
    "versions": "array<string>",
    "found": _FINDINGS_TYPE,
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of counts in O(n log n) by stride doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        max_exponent = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return _let(values, scan)


def _find_secret_spans(text: Column, rule: SecretRule) -> Column:
    """Return the spans a rule matches. End offsets are running sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    spans = F.zip_with(
        _prefix_scan(segment_lengths, lambda current, previous: current + previous),
        F.zip_with(
            matches, F.regexp_extract_all(text, pattern, rule.group), get_span_length
        ),
        lambda end, length: F.struct(F.lit(rule.version), end - length, end),
    )
    return F.filter(spans.cast(_FINDINGS_TYPE), lambda span: span.start.isNotNull())


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with its rule `versions` and findings (`found`)."""
    if Location(spark, path).exists():
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _LEDGER_SCHEMA.items())
        return spark.read.schema(schema).parquet(path)
    null_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in _LEDGER_SCHEMA.items()
    ]
    return spark.range(1).select(*null_cols).limit(0)


def _update_ledger(
    texts_df: DataFrame,
    blobs_df: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
) -> None:
    """Scan and append the missing (blob, rule version) pairs, using one `holder` per blob."""
    scanned_df = (
        read_ledger(texts_df.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("versions")).alias("seen"))
    )
    required_versions = F.lit([rule.version for rule in rules])
    missing_versions = F.array_except(required_versions, F.coalesce("seen", F.array()))
    pending_df = materialize(
        blobs_df.join(scanned_df, "blob", "left")
        .select("blob", "holder", missing_versions.alias("versions"))
        .filter(F.size("versions") > 0)
    )
    if pending_df.isEmpty():
        return

    def apply_rule(rule: SecretRule) -> Column:
        needs_scan = F.array_contains("versions", rule.version) & F.col("text").rlike(
            rule.pattern
        )
        return F.when(needs_scan, _find_secret_spans(F.col("text"), rule)).otherwise(
            F.array()
        )

    findings = F.concat(*map(apply_rule, rules)).alias("found")
    scans_df = texts_df.join(pending_df, ["blob", "holder"]).select(
        "blob", "versions", findings
    )
    scans_df.distinct().write.mode("append").parquet(ledger_path)


def _get_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the `secrets` found by `rules` for each blob with at least one finding."""
    rule_no = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = F.element_at(kinds, span.rule_no)
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule_no", "end")))
    return (
        ledger_df.select("blob", F.inline("found"))
        .withColumn("rule_no", rule_no.cast("int"))
        .filter(F.col("rule_no") > 0)
        .groupBy("blob")
        .agg(F.transform(sorted_spans, label_span).alias("secrets"))
    )


def find_secrets(
    documents: DataFrame,
    ledger_path: str,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger at `ledger_path` and add a `secrets` column to every row.

    `secrets` is a possibly empty array of `(kind, start, end)`, sorted by start and then by rule
    order. Offsets are zero-based, in code points, and `end` is exclusive. Spans of different kinds
    may overlap.

    `path_cols` locate each file version. They are used only to pick one representative per blob
    and to salt skewed blobs, so they may contain nulls or duplicates. The scan shuffles text only
    if there are too many unscanned blobs for Spark to broadcast. Findings are then joined only to
    the rows that pass a Bloom filter.
    """
    content_hash = F.unhex(F.sha2(sanitize_text(text_col), 256))
    salt = compute_salt(*path_cols)
    texts_df = documents.select(
        content_hash.alias("blob"),
        F.xxhash64(*path_cols).alias("holder"),
        salt.alias("salt"),
        sanitize_text(text_col).alias("text"),
    )
    blob_aggs = F.min("holder").alias("holder"), F.collect_set("salt").alias("salts")
    blobs_df = materialize(texts_df.groupBy("blob").agg(*blob_aggs))
    _update_ledger(texts_df, blobs_df, ledger_path, rules)
    findings_df = _get_findings(
        read_ledger(documents.sparkSession, ledger_path), rules
    ).join(blobs_df, "blob")
    lookup_df = materialize(
        findings_df.select(F.col("blob").alias("key"), "salts", "secrets")
    )
    may_have_secrets = bloom_might_contain(content_hash, lookup_df.select("key"))
    joined_df = salted_lookup_join(
        documents.filter(may_have_secrets), content_hash, salt, lookup_df
    )
    clean_df = documents.filter(~may_have_secrets).withColumn("secrets", F.lit(None))
    return joined_df.union(clean_df).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redacted(text_col: str = "text", secrets_col: str = "secrets") -> Column:
    """Replace secrets with `REDACTION_PLACEHOLDER`, merging overlapping or adjacent spans.

    Text without secrets is returned unchanged.
    """
    spans = F.col(secrets_col)
    placeholder = F.encode(F.lit(REDACTION_PLACEHOLDER), "UTF-32")

    # UTF-32 allows constant-time indexing, whereas indexing a string scans from the start.
    def build_segments(utf32_text: Column) -> Column:
        def build_segment(max_end: Column, i: Column) -> Column:
            next_start = F.get(spans, i + 1).start
            length = F.coalesce(4 * next_start, F.length(utf32_text)) - 4 * max_end
            gap_text = F.substring(
                utf32_text, (4 * max_end + 1).cast("int"), length.cast("int")
            )
            ends_merged_span = next_start.isNull() | (next_start > max_end)
            return F.when(
                ends_merged_span, F.decode(F.concat(placeholder, gap_text), "UTF-32")
            )

        return F.transform(_prefix_scan(spans["end"], F.greatest), build_segment)

    head = F.left(sanitize_text(text_col), spans[0].start.cast("int"))
    tail = F.array_join(
        _let(F.encode(sanitize_text(text_col), "UTF-32"), build_segments), ""
    )
    return F.when(F.size(spans) > 0, F.concat(head, tail)).otherwise(F.col(text_col))
