"""Incremental credential scanning across all versions of all files.

Each version is content-addressed by its SHA-256, called its *blob*. A ledger records the rule
versions each blob has been scanned with, along with the findings. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.llm.columns import sha256_digest, sanitise_text
from aneroid.llm.skew import salted_join, split_by_key_membership
from aneroid.llm.staging import Workspace, small_batches
from aneroid.sources.folders import exists, empty_df

LEDGER_SCHEMA = "blob BINARY, rules ARRAY<BIGINT>, found ARRAY<STRUCT<rule BIGINT, start INT, end INT>>"
MAX_BROADCAST_BLOBS = 20_000
_FINDING_TYPE = pa.struct(
    [("rule", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)


def _entropy(value: str) -> float:
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


@dataclass(frozen=True)
class Rule:
    """A detection regex with length and entropy thresholds for its last capture group.

    The pattern must behave the same in Python and RE2. If it has no groups, the thresholds apply to
    the full match. ``min_entropy`` is in bits per character.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> int:
        """A 64-bit fingerprint that changes whenever the rule does."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of leftmost non-overlapping matches that meet the length and entropy thresholds."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups] or ""
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(?:-----END [A-Z ]*-----)?",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    # A bare header also matches and is then discarded, so the search does not restart inside it.
    Rule("jwt", r"\beyJ[\w-]{8,}(?:\.eyJ[\w-]{8,}\.([\w-]{8,}))?", min_length=8),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", min_length=6),
    Rule("bearer", r"\bBearer ([\w.~+/=-]{20,})", min_entropy=3.5),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, which has one row per blob scan with the applied rule versions and findings."""
    if not exists(spark, ledger_path):
        return empty_df(spark, StructType.fromDDL(LEDGER_SCHEMA))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _collect_distinct_elements(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)


def _scan_blobs(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    rules_by_version = {rule.version: rule for rule in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches: list[list[tuple]] = [[] for _ in range(len(batch))]
            # A single RE2 pass filters out most texts; Python then locates matches in the rest.
            for row_index in np.flatnonzero(
                pc.match_substring_regex(batch["text"], combined_pattern)
            ):
                text = batch["text"][row_index].as_py()
                for version in batch["rules"][row_index].as_py():
                    matches[row_index] += [
                        (version, *span)
                        for span in rules_by_version[version].spans(text)
                    ]
            findings = pa.array(matches, pa.list_(_FINDING_TYPE))
            yield batch.select(["blob", "rules"]).append_column("found", findings)

    return pending_df.mapInArrow(scan, LEDGER_SCHEMA)


def _find_unscanned_texts(
    contents_df: DataFrame, blobs_df: DataFrame, rule_versions: Column
) -> DataFrame | None:
    """Return one text and the pending ``rules`` for each blob that needs scanning, or None if none does.

    Texts that have never been scanned and have a single path are scanned without a shuffle. Only the
    rest are shuffled, to deduplicate them and join their pending rules.
    """
    unscanned_df = blobs_df.where(F.size("rules") > 0).select("blob", "rules")
    if not (n_unscanned := unscanned_df.count()):
        return None

    def deduplicate_and_join_rules(texts_df: DataFrame) -> DataFrame:
        return texts_df.dropDuplicates(["blob"]).join(unscanned_df, "blob")

    if n_unscanned <= MAX_BROADCAST_BLOBS:
        return deduplicate_and_join_rules(
            contents_df.join(
                F.broadcast(unscanned_df.select("blob")), "blob", "left_semi"
            )
        )
    duplicate_or_scanned_df = blobs_df.where(
        (F.col("n_paths") > 1) | (F.col("rules") != rule_versions)
    )
    new_df, remaining_df = split_by_key_membership(
        contents_df, duplicate_or_scanned_df, "blob"
    )
    return deduplicate_and_join_rules(remaining_df).unionByName(
        new_df.withColumn("rules", rule_versions)
    )


def scan_versions(
    versions_df: DataFrame,
    ledger_path: str,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``path_cols``, ``blob`` and ``findings``.

    ``path_cols`` are the columns that identify a version, such as repository, commit and file. Findings
    are ``(start, rank, kind, end)`` in code points, end exclusive, ordered by start and then by the
    rule's ``rank`` in ``rules``. The ledger is append-only and stores no text. Duplicate rows
    written by interrupted or concurrent runs do not affect the result.

    Null text is treated as empty and has no findings. Every input row is returned, including
    duplicates and null paths; empty input returns no rows. Long texts are scanned in full, in linear
    time with the built-in rules, and extra columns are ignored.
    """
    spark = versions_df.sparkSession
    workspace = Workspace(spark, "secrets")
    blob = sha256_digest(sanitise_text()).alias("blob")
    paths_df = workspace.store(
        "paths", versions_df.select(F.struct(*path_cols).alias("path"), blob)
    )
    counts_df = paths_df.groupBy("blob").agg(F.count("*").alias("n_paths"))

    rule_versions = F.array(*(F.lit(rule.version).cast("long") for rule in rules))
    scanned_df = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(_collect_distinct_elements("rules"))
    )
    pending_rules = F.coalesce(
        F.array_except(rule_versions, "rules"), rule_versions
    ).alias("rules")
    blobs_df = workspace.store(
        "blobs",
        counts_df.join(scanned_df, "blob", "left").select(
            "blob", "n_paths", pending_rules
        ),
    )
    if (
        pending_df := _find_unscanned_texts(
            versions_df.select(blob, sanitise_text().alias("text")),
            blobs_df,
            rule_versions,
        )
    ) is not None:
        with small_batches(spark):
            _scan_blobs(pending_df, rules).write.mode("append").parquet(ledger_path)

    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def enrich_finding(finding: Column) -> Column:
        rank = F.array_position(rule_versions, finding["rule"]).cast("int") - 1
        fields = {
            "start": finding["start"],
            "rank": rank,
            "kind": kinds[rank],
            "end": finding["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    active_findings = F.filter(
        "found", lambda finding: F.array_contains(rule_versions, finding["rule"])
    )
    ledger_matches_df = read_ledger(spark, ledger_path).where(F.size("found") > 0)
    findings_df = (
        ledger_matches_df.groupBy("blob")
        .agg(_collect_distinct_elements("found"))
        .join(blobs_df, "blob")
    )
    findings = F.sort_array(F.transform(active_findings, enrich_finding)).alias(
        "findings"
    )
    findings_df = workspace.store(
        "leaky", findings_df.select("blob", "n_paths", findings)
    )
    workspace.discard("blobs")
    joined_df = salted_join(
        paths_df,
        findings_df,
        "blob",
        weight="n_paths",
        spread=F.col("path"),
        how="left",
    )
    return joined_df.select(
        "path.*", "blob", F.coalesce("findings", F.array()).alias("findings")
    )


def redact(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping findings with a single ``mask``. Null text stays null."""

    @F.arrow_udf("STRING")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_findings = pc.greater(pc.fill_null(pc.list_value_length(spans), 0), 0)
        redacted = []
        for row_text, row_spans in zip(
            texts.filter(has_findings).to_pylist(),
            spans.filter(has_findings).to_pylist(),
        ):
            parts, cursor = [], 0
            for span in row_spans:
                if span["start"] >= cursor:
                    parts += [row_text[cursor : span["start"]], mask]
                cursor = max(cursor, span["end"])
            redacted.append("".join([*parts, row_text[cursor:]]))
        return pc.replace_with_mask(texts, has_findings, pa.array(redacted, texts.type))

    text_to_redact = F.when(F.size(findings) > 0, F.make_valid_utf8(text))
    return F.coalesce(mask_spans(text_to_redact, findings), text)
