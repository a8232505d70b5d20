"""Incremental secret scanning across file versions, using only built-in Spark expressions.

A *blob* is a text identified by its SHA-256 and is scanned once per rule. The scan cache records
the rule versions applied to each blob and their matches, so later runs scan only new blobs, and
cached blobs only with new or changed rules. The cache stores positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let, with_materialized_columns
from tabsheaf.functions.numbers import quotient
from tabsheaf.llm.corpus import (
    TEXT_JOIN_BROADCAST_BYTES,
    text_or_empty,
    wrap_row_in_struct,
)
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.scratch import materialize
from tabsheaf.sources.tables import create_local_dataframe
from tabsheaf.storage.files import HadoopPath, without_wildcards

# Match positions are delta-encoded: `step` counts code points from the end of the rule's previous match to this one's end.
_MATCHES_SCHEMA = "array<struct<rule_version: string, match_no: int, step: int, length: int, is_secret: boolean>>"
_SCAN_CACHE_SCHEMA = (
    f"blob binary, rule_versions array<string>, matches {_MATCHES_SCHEMA}"
)
_BLOCK_LENGTH = 256
# Maximum Bloom filter size, in rows of two longs. The false positive rate is under 10% at ten million pending blobs.
_PREFILTER_CELLS = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost, non-overlapping `pattern` matches whose `group` has at least `min_length` characters.

    `pattern` is a Java regex that must not match the empty string. `hint` is a literal that every
    match contains, used as a cheap prefilter.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", hint="AKIA"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Published key and token formats. A truncated private key is still matched without its END line.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+(?:Proc-Type|DEK-Info):.*+){0,2}"
        r"[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hint="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", hint="J"
    ),
    SecretRule(
        "github_token", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{60,})", hint="_"
    ),
    SecretRule("slack_token", r"\bxox[abeprs]-[A-Za-z0-9-]{20,}", hint="xox"),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hint="://"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanCache:
    """A Parquet-backed cache of scan results, together with the active rules.

    Methods take file versions: rows with a `text` column and any others, such as path and commit.
    Null text is treated as empty. Each input row, including duplicates, produces one output row, and
    empty input produces none. Cache rows are self-contained, so a failed run leaves the cache valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("there must be at least one rule")
        self.spark = spark
        self.folder = folder
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per blob and run that scanned it, with the applied `rule_versions` and their `matches`."""
        if self._is_new():
            return create_local_dataframe(self.spark, [], _SCAN_CACHE_SCHEMA)
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(
            without_wildcards(self.folder)
        )

    def update(self, file_versions: DataFrame) -> None:
        """Scan the (blob, rule version) pairs missing from the cache and append the results."""
        pending = self._due(self._sieved(file_versions))
        scanned = pending.select(
            "blob",
            "rule_versions",
            F.concat(*map(_find_rule_matches, self.rules)).alias("matches"),
        )
        scanned.write.mode("append").parquet(self.folder)

    def findings(self) -> DataFrame:
        """Return `(blob, secrets)` for blobs with at least one finding under the active rules."""
        match_window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
        spans = (
            self.entries()
            .select("blob", F.inline("matches"))
            .withColumn(
                "rule_no",
                F.array_position(self._rule_versions(), F.col("rule_version")).cast(
                    "int"
                )
                - 1,
            )
            .where("rule_no >= 0")
            .repartition("blob")
            .distinct()
            .withColumn("end", F.sum("step").over(match_window).cast("int"))
            .where("is_secret")
            .withColumn("start", F.col("end") - F.col("length"))
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        secrets = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rule_no", "end"))),
            lambda span: F.struct(
                kinds[span.rule_no].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        return spans.groupBy("blob").agg(secrets.alias("secrets"))

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the cache and add a `secrets` column, replacing any column of that name.

        Each secret is a `(kind, start, end)` span in zero-based code points with an exclusive end.
        Spans are ordered by start, then by rule. Spans from different rules may overlap.
        """
        joined = self._joined(file_versions)
        return joined.select(
            F.col("row").withField("secrets", F.col("secrets")).alias("row")
        ).select("row.*")

    def redact(
        self, file_versions: DataFrame, placeholder: str = "[SECRET]"
    ) -> DataFrame:
        """Update the cache and replace each contiguous run of secrets in `text` with `placeholder`, preserving other data."""
        text = F.col("row.text")
        secrets = F.col("secrets")
        redacted = F.when(
            F.size(secrets) > 0, _redact_spans(text, secrets, placeholder)
        ).otherwise(text)
        return (
            self._joined(file_versions)
            .select(F.col("row").withField("text", redacted).alias("row"))
            .select("row.*")
        )

    def _is_new(self) -> bool:
        return not HadoopPath(self.spark, self.folder).exists()

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _due(self, blobs: DataFrame) -> DataFrame:
        """Return one row per `blob` that needs scanning, with its pending `rule_versions`."""
        cached = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending = F.array_except(self._rule_versions(), F.coalesce("seen", F.array()))
        deduped = blobs.dropDuplicates(["blob"])
        return (
            deduped.join(cached, "blob", "left")
            .withColumn("rule_versions", pending)
            .where("size(rule_versions) > 0")
        )

    def _sieved(self, file_versions: DataFrame) -> DataFrame:
        """Prefilter to pending `(blob, text)` rows, plus a few false positives, to avoid shuffling already scanned texts.

        Pending blobs are identified by content hash alone and broadcast as a Bloom filter of bounded size.
        """
        if self._is_new():
            return file_versions.select(
                _content_hash().alias("blob"), text_or_empty().alias("text")
            )
        blobs = with_materialized_columns(
            file_versions.select(text_or_empty().alias("text")), blob=_content_hash()
        )
        cell = F.pmod(F.xxhash64("blob"), F.lit(_PREFILTER_CELLS))
        bitmask = F.expr(
            " | ".join(f"shiftleft(1L, hash(blob, {seed}) & 63)" for seed in range(3))
        )
        pending = self._due(blobs.select("blob"))
        bloom_filter = materialize(
            pending.groupBy(cell.alias("cell")).agg(F.bit_or(bitmask).alias("set_bits"))
        )
        might_contain = (cell == F.col("cell")) & (
            bitmask.bitwiseAND(F.col("set_bits")) == bitmask
        )
        return blobs.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def _joined(self, file_versions: DataFrame) -> DataFrame:
        self.update(file_versions)
        # Rows that share a blob differ in their other columns, so use those columns to salt the join.
        salt_cols = [
            name
            for name, dtype in file_versions.dtypes
            if name != "text" and dtype in ("bigint", "int", "string")
        ]
        salt_hash = F.xxhash64(
            F.lit(0), *[F.col(f"`{name.replace('`', '``')}`") for name in salt_cols]
        )
        joined = lookup_join(
            wrap_row_in_struct(file_versions, blob=_content_hash(), spread=salt_hash),
            materialize(self.findings()),
            ["blob"],
            "left",
            spread_by=["spread"],
            max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
        )
        return joined.select("row", F.coalesce("secrets", F.array()).alias("secrets"))


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Find the rule's matches in `text` if the rule is pending. Positions are derived from the gaps between matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        F.split(text, pattern).alias("gap"),
    )

    def encode_match(match: Column, match_no: Column) -> Column:
        length = F.length(match.whole)
        is_secret = F.length(match.value) >= rule.min_length
        return F.struct(
            F.lit(rule.version),
            match_no,
            F.length(match.gap) + length,
            length,
            is_secret,
        )

    entries = F.transform(
        F.filter(matches, lambda match: match.whole.isNotNull()), encode_match
    ).cast(_MATCHES_SCHEMA)
    should_scan = (
        F.array_contains("rule_versions", rule.version)
        & text.contains(rule.hint)
        & text.rlike(rule.pattern)
    )
    return F.when(should_scan, entries).otherwise(F.array().cast(_MATCHES_SCHEMA))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between `spans` with `placeholder`. Sorting starts and ends independently handles overlapping spans."""
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans.end), 0).alias("first"),
        F.array_append(spans.start, F.length(text)).alias("stop"),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.first < gap.stop)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def extract_gaps(blocks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            block_indices = F.sequence(
                *[
                    quotient(pos, _BLOCK_LENGTH).cast("int")
                    for pos in (gap.first, gap.stop)
                ]
            )
            block_text = F.array_join(
                F.transform(block_indices, lambda block_idx: F.get(blocks, block_idx)),
                "",
            )
            return block_text.substr(
                gap.first % _BLOCK_LENGTH + 1, gap.stop - gap.first
            )

        return F.transform(valid_gaps, extract_gap)

    # Slicing short blocks keeps this linear; `substring` on the full text would rescan from the start for each span.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_LENGTH}}}+"), 0)
    return F.array_join(let(blocks, extract_gaps), placeholder)
