"""Incremental secret scanning over every historical version of a text, backed by a ledger of previous scans.

Each version's content is a blob, addressed by its SHA-256. The ledger records which rule versions have been applied to
each blob, and their findings. A scan processes only the (blob, rule version) pairs missing from the ledger, using one
copy of each blob, and then joins the findings back to every path. It uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortvalue.llm.corpus import (
    DOC_ID,
    TEXT,
    broadcast_if_small,
    temp_column_name,
    materialize_and_deduplicate,
    sanitize_text,
)
from cohortvalue.llm.salting import salted_join
from cohortvalue.sources import files
from cohortvalue.sources.tables import SUCCESS_MARKER
from cohortvalue.sources.workspace import stage_table

BLOB_HASH = "blob"
SPANS = "spans"
REDACTION_MARKER = "[REDACTED]"

_SPAN_FIELDS = "start: int, end: int, value_start: int"
_SPANS_TYPE = f"array<struct<kind: string, {_SPAN_FIELDS}>>"
_LEDGER_SCHEMA = f"{BLOB_HASH} binary, rules array<string>, findings array<struct<rule: string, {_SPAN_FIELDS}>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    ``group`` is the capture group holding the secret value, and must end where the match ends. Matches whose value is
    shorter than ``min_chars`` are dropped. A finding spans the whole match and records where the value starts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes with the rule's definition, so an edited rule is reapplied to all blobs."""
        definition = f"{self.group} {self.min_chars} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a documented, recognisable format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


class BlobLedger:
    """A directory with one Parquet table per scan, visible once committed. It stores offsets, never secret values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the rule versions applied and their findings."""
        scan_paths = [
            f"{self.path}/{name}"
            for name in files.list_committed_dirs(self.spark, self.path, SUCCESS_MARKER)
        ]
        if not scan_paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{_LEDGER_SCHEMA}>>)) WHERE false"
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = (DOC_ID,),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan ``versions`` and return each row's ``keys`` (such as path and revision), ``blob`` and ``spans``.

        Spans are (``kind``, ``start``, ``end``, ``value_start``) in code points with an exclusive end, sorted by start
        and then by rule order. Null and empty texts have no spans, and long texts are scanned in full. Keys may be null
        or duplicated, other columns are dropped, and empty input returns no rows.
        """
        rules = list(dict.fromkeys(rules))
        texts = versions.select(
            F.struct(*keys).alias("key"), sanitize_text()
        ).withColumn(BLOB_HASH, _content_hash())
        blob_refs = stage_table(texts.drop(TEXT), "blob-addresses")
        pending = stage_table(self._due(blob_refs, rules), "due-blobs")
        if not pending.isEmpty():
            entries = _scan_blobs(_join_blob_texts(pending, texts), rules)
            entries.write.parquet(
                f"{files.new_version_path(self.path)}-{uuid.uuid4().hex[:8]}"
            )
        joined = salted_join(
            blob_refs, stage_table(self._spans(rules), "blob-spans"), BLOB_HASH
        )
        return joined.select(
            "key.*",
            BLOB_HASH,
            F.coalesce(SPANS, F.array().cast(_SPANS_TYPE)).alias(SPANS),
        )

    def redact(
        self,
        docs: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        marker: str = REDACTION_MARKER,
    ) -> DataFrame:
        """Return all documents, replacing each run of overlapping or adjacent secrets in ``text`` with ``marker``.

        Only the secret values are replaced. Texts without secrets, including nulls, and other columns are unchanged.
        """
        id_col = temp_column_name()
        blob_col = temp_column_name()
        offsets_col = temp_column_name()
        flagged = self.scan(docs, rules=rules).filter(F.size(SPANS) > 0)
        # Serialize the offsets to a string so that they count towards the broadcast size estimate.
        offsets = F.to_json(
            F.array(F.sort_array(f"{SPANS}.value_start"), F.sort_array(f"{SPANS}.end"))
        )
        redactions = flagged.select(
            F.col(DOC_ID).alias(id_col),
            F.col(BLOB_HASH).alias(blob_col),
            offsets.alias(offsets_col),
        )
        redactions = broadcast_if_small(
            materialize_and_deduplicate(redactions, "redactions")
        )
        joined = docs.join(
            redactions,
            F.col(DOC_ID).eqNullSafe(F.col(id_col))
            & (_content_hash() == F.col(blob_col)),
            "left",
        )
        redacted = _evaluate_once(
            F.from_json(offsets_col, "array<array<int>>"),
            lambda bounds: _redact_spans(bounds[0], bounds[1], marker),
        )
        text = F.when(F.col(offsets_col).isNull(), F.col(TEXT)).otherwise(redacted)
        return joined.withColumn(TEXT, text).drop(id_col, blob_col, offsets_col)

    def _due(self, blob_refs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that need scanning, each with its unapplied rule versions and one of its path hashes."""
        blobs = blob_refs.groupBy(BLOB_HASH).agg(F.min(_path_hash()).alias("path"))
        applied_rules = (
            self.entries()
            .groupBy(BLOB_HASH)
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        missing_rules = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        )
        pending = blobs.join(applied_rules, BLOB_HASH, "left").select(
            "path", BLOB_HASH, missing_rules.alias("rules")
        )
        return pending.filter(F.size("rules") > 0)

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's findings for these rule versions, deduplicating those written by concurrent scans."""

        def with_rule_rank(finding: Column) -> Column:
            rank = F.array_position(_rule_versions(rules), finding.rule)
            return F.struct(
                finding.start, rank.alias("rank"), finding.end, finding.value_start
            )

        def with_rule_kind(span: Column) -> Column:
            kind = F.lit([rule.kind for rule in rules])[span.rank.cast("int") - 1]
            return F.struct(kind.alias("kind"), span.start, span.end, span.value_start)

        flagged = self.entries().filter(F.size("findings") > 0)
        findings = F.transform(F.flatten(F.collect_list("findings")), with_rule_rank)
        sorted_spans = F.sort_array(F.filter(findings, lambda span: span.rank > 0))
        merged = flagged.groupBy(BLOB_HASH).agg(
            _evaluate_once(sorted_spans, _deduplicate_sorted_array).alias(SPANS)
        )
        return merged.select(
            BLOB_HASH, F.transform(SPANS, with_rule_kind).cast(_SPANS_TYPE).alias(SPANS)
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _path_hash() -> Column:
    return F.xxhash64("key")


def _join_blob_texts(pending: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach one copy of the text to each pending blob.

    Including the path in the key spreads a blob's copies across partitions, and duplicate rows are aggregated before
    the shuffle. When the pending blobs are few enough to broadcast, Spark pushes the semi join down to the scan and
    shuffles only the matching rows.
    """
    join_keys = ["path", BLOB_HASH]
    deduplicated = (
        texts.select(_path_hash().alias("path"), BLOB_HASH, TEXT)
        .groupBy(join_keys)
        .agg(F.first(TEXT).alias(TEXT))
    )
    return deduplicated.join(pending, join_keys, "left_semi").join(pending, join_keys)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. A named column could be inlined in a lambda and run per element."""
    return F.transform(F.array(value), func)[0]


def _deduplicate_sorted_array(ordered: Column) -> Column:
    """Deduplicate a sorted array of structs. The built-in ``array_distinct`` takes quadratic time on structs."""
    return F.filter(
        ordered, lambda item, index: ~item.eqNullSafe(F.get(ordered, index - 1))
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return a rule's matches, if it is pending, with each one's length and end offset relative to the previous end."""
    pattern = F.lit(rule.pattern)

    def measure_matches(matches: Column) -> Column:
        values = (
            F.regexp_extract_all(TEXT, pattern, rule.group) if rule.group else matches
        )
        gaps = F.slice(F.split(TEXT, pattern), 1, F.size(matches))
        parts = F.arrays_zip(
            matches.alias("whole"), values.alias("tested"), gaps.alias("gap")
        )
        return F.when(F.size(matches) > 0, F.transform(parts, to_match_struct))

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("place"),
            F.length(part.whole).alias("length"),
            F.length(part.tested).alias("value_length"),
            (F.length(part.gap) + F.length(part.whole)).alias("advance"),
            (F.length(part.tested) >= rule.min_chars).alias("passes"),
        )

    return F.when(
        F.array_contains("rules", rule.version),
        _evaluate_once(F.regexp_extract_all(TEXT, pattern, 0), measure_matches),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rules. Offsets are running sums, so the cost is linear in the match count."""
    matches = F.flatten(F.array_compact(F.array(*map(_find_matches, rules))))
    exploded = blobs.select(BLOB_HASH, "rules", F.inline_outer(matches)).repartition(
        BLOB_HASH
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(BLOB_HASH, "rule").orderBy("place"))
        .cast("int")
    )
    start = end - F.col("length")
    value_start = end - F.col("value_length")
    finding = F.struct(
        "rule", start.alias("start"), end.alias("end"), value_start.alias("value_start")
    )
    findings = exploded.select(
        BLOB_HASH, "rules", F.when(F.col("passes"), finding).alias("finding")
    )
    return findings.groupBy(BLOB_HASH, "rules").agg(
        F.collect_list("finding").alias("findings")
    )


def _redact_spans(starts: Column, ends: Column, marker: str) -> Column:
    """Replace the spans in the text with ``marker``.

    ``starts`` and ``ends`` must each be sorted, so that the text to keep lies between an end and the next start.
    """

    def join_segments(characters: Column) -> Column:
        def extract_segment(prev_end: Column, next_start: Column) -> Column:
            offset = F.zeroifnull(prev_end)
            segment = F.slice(
                characters,
                offset + 1,
                F.coalesce(next_start, F.size(characters)) - offset,
            )
            return F.when(
                F.coalesce(prev_end < next_start, F.lit(True)),
                F.array_join(segment, ""),
            )

        return F.array_join(
            F.zip_with(
                F.array_prepend(ends, F.lit(None).cast("int")), starts, extract_segment
            ),
            marker,
        )

    return _evaluate_once(F.split(sanitize_text(), ""), join_segments)
