"""Incremental secret scanning across all file versions, scanning each distinct text only once per rule.

A *blob* is a text, content-addressed by its SHA-256. The ledger records which rule versions have
scanned each blob, along with their findings. A run scans only the (blob, rule) pairs missing from the
ledger: new blobs against all rules, and existing blobs against new or changed rules. It then joins all
findings back to every path and version that contains the blob. The ledger stores only offsets, never
the secrets themselves.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.functions.arrays import let, running_sums
from playtally.llm.documents import nest_rows, text_or_empty, unnest_rows
from playtally.operators.skew import LookupTable
from playtally.storage.versioned import VersionedTable

MASK = "[SECRET]"
MAX_RULES = 63

_FINDINGS_TYPE = "ARRAY<STRUCT<rule: STRING, start: INT, secret_start: INT, end: INT>>"
_LEDGER_SCHEMA = f"blob_id BINARY, rules ARRAY<STRING>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    The secret is capture group `secret_group`, which must extend to the end of the match. Matches
    whose secret is shorter than `min_length` are dropped, and the text they cover is not rescanned.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Additional rules for credentials with publicly documented formats.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]+"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", secret_group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _scan(text: Column, rule: Rule) -> Column:
    """Return a rule's findings. Spark returns matches without offsets, so derive them from gap and match lengths."""

    def to_finding(hit: Column) -> Column:
        start = hit.end - F.length(hit.match)
        secret_start = hit.end - F.length(hit.secret)
        return F.struct(F.lit(rule.version), start, secret_start, hit.end)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = running_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.secret_group)
        hits = F.arrays_zip(matches, secrets, ends).cast(
            "ARRAY<STRUCT<match: STRING, secret: STRING, end: INT>>"
        )
        findings = F.transform(
            F.filter(hits, lambda hit: F.length(hit.secret) >= rule.min_length),
            to_finding,
        )
        return F.when(F.size(matches) > 0, findings.cast(_FINDINGS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _mask_findings(text: Column, findings: Column) -> Column:
    """Replace each secret with a mask, merging overlapping spans. Return null if there are no findings."""

    def extract_gaps(code_points: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = F.substring(code_points, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32"),
            )

        # With starts and ends sorted independently, no secret covers the range from the nth end to the next start.
        gap_starts = F.array_prepend(F.sort_array(findings.end), 0)
        return F.zip_with(
            gap_starts,
            F.array_append(F.sort_array(findings.secret_start), F.length(text)),
            decode_slice,
        )

    # UTF-32 allows constant-time indexing, whereas UTF-8 would need a scan from the start for every secret.
    return F.when(
        F.size(findings) > 0,
        F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), MASK),
    )


class SecretLedger:
    """Scan results persisted at `path`. Each run commits atomically, so an interrupted run is safe to retry.

    Methods accept any DataFrame with a `text` column and one row per path and version. Null text is
    treated as the empty blob, and duplicate rows or texts map to a single blob.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES
    ) -> None:
        if not 0 < len(set(rules)) == len(rules) <= MAX_RULES:
            raise ValueError(
                f"A ledger takes 1 to {MAX_RULES} different rules at a time"
            )
        self.rules = rules
        self.table = VersionedTable(
            spark, path, schema=StructType.fromDDL(_LEDGER_SCHEMA)
        )
        self._versions = F.array(*[F.lit(rule.version) for rule in rules])

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs not yet scanned by every rule. Bit n of `due` is set if rule n is pending."""
        scanned_flags = [
            F.array_contains("rules", rule.version).cast("bigint")
            for rule in self.rules
        ]
        scanned_mask = sum(
            F.shiftleft(flag, index) for index, flag in enumerate(scanned_flags)
        )
        scanned_blobs = (
            self.table.read_or_empty()
            .groupBy("blob_id")
            .agg(F.bit_or(scanned_mask).alias("seen"))
        )
        pending_mask = F.lit((1 << len(self.rules)) - 1) - F.coalesce("seen", F.lit(0))
        joined = (
            blobs.select("blob_id").distinct().join(scanned_blobs, "blob_id", "left")
        )
        return joined.select("blob_id", pending_mask.alias("due")).filter(
            F.col("due") > 0
        )

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule) pairs missing from the ledger and return the number of pairs scanned."""
        blobs = file_versions.select(
            _blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        unscanned = LookupTable(self._unseen(blobs), ["blob_id"])
        n_pairs = unscanned.rows.agg(F.sum(F.bit_count("due"))).first()[0] or 0
        if not n_pairs:
            return 0
        if unscanned.is_small and self.table.exists():
            # Broadcast join first, so previously scanned texts are filtered out before the shuffle.
            pending = blobs.join(F.broadcast(unscanned.rows), "blob_id").dropDuplicates(
                ["blob_id"]
            )
        else:
            pending = blobs.dropDuplicates(["blob_id"]).join(unscanned.rows, "blob_id")

        def is_pending(rule_index: Column) -> Column:
            return F.bit_get("due", rule_index) == 1

        rule_findings = [
            F.when(is_pending(F.lit(i)), _scan(F.col("text"), rule))
            for i, rule in enumerate(self.rules)
        ]
        scanned_rules = F.filter(self._versions, lambda _, i: is_pending(i)).alias(
            "rules"
        )
        findings = F.flatten(F.array_compact(F.array(*rule_findings))).alias("findings")
        self.table.append(pending.select("blob_id", scanned_rules, findings))
        return n_pairs

    def _with_findings(self, file_versions: DataFrame) -> DataFrame:
        self.update(file_versions)

        def format_finding(finding: Column) -> Column:
            rule_number = F.array_position(self._versions, finding.rule).alias(
                "rule_number"
            )
            kind = F.regexp_replace(finding.rule, "-[^-]*$", "").alias("kind")
            offsets = [
                finding[name].alias(name) for name in ("start", "secret_start", "end")
            ]
            return F.struct(offsets[0], rule_number, kind, *offsets[1:])

        entries = (
            self.table.read_or_empty().filter(F.size("findings") > 0).groupBy("blob_id")
        )
        all_findings = F.transform(
            F.flatten(F.collect_list("findings")), format_finding
        )
        active_findings = F.filter(
            all_findings, lambda finding: finding.rule_number > 0
        )
        findings_by_blob = LookupTable(
            entries.agg(F.sort_array(active_findings).alias("findings")), ["blob_id"]
        )
        path_and_version = F.col("row").withField("text", F.lit("")).cast("string")
        rows = nest_rows(file_versions, blob_id=_blob_id()).withColumn(
            "origin", path_and_version
        )
        joined = findings_by_blob.attach(rows, spread_by="origin", how="left")
        return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row with `findings` in place of its text.

        Each finding has a `kind`, and the `start`, `secret_start` and exclusive `end` of the match
        as zero-based code point offsets. Findings are sorted by start, then by rule order. An
        existing `findings` column in the input is replaced.
        """
        return (
            self._with_findings(file_versions.drop("findings"))
            .select("row.*", "findings")
            .drop("text")
        )

    def redact(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row with its secrets masked. Texts without secrets are unchanged."""
        return unnest_rows(
            self._with_findings(file_versions),
            _mask_findings(F.col("row.text"), F.col("findings")),
        )
