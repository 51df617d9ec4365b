"""Incremental secret scanning over a file history, where the same content is never rescanned by the same rule."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from platecast.functions.arrays import array_literal, coalesce_empty_array
from platecast.llm.secret_rules import DEFAULT_RULES, SecretRule
from platecast.llm.steps import (
    repartition_for_compute,
    restore_original_columns,
    stored_steps,
    text_or_empty,
)
from platecast.operators.batches import dense
from platecast.operators.joins import skew_join
from platecast.sources.storage import MaterializeFn, exists, materialize

# For up to this many new blobs, broadcast their hashes to avoid shuffling the full history.
MAX_BROADCAST_BLOBS = 100_000

# Up to this many duplicates of a row can always go to one task without being treated as a hot key.
_MAX_TOLERATED_DUPLICATES = 100

_SPAN_FIELDS = ("start", "end", "value_start", "value_end")
_FINDING_TYPE = pa.struct(
    [("rule", pa.string()), *((name, pa.int64()) for name in _SPAN_FIELDS)]
)
_LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule string, start long, end long, value_start long, value_end long>>"
)
_BLOB_VERSION_KEYS = ["blob", "holder"]


@dataclass(frozen=True)
class SecretLedger:
    """A Parquet directory that records which rule versions have scanned each *blob*, a text identified by its SHA-256.

    Each record is self-contained: it lists the ``rules`` applied in one scan of a ``blob`` and their ``findings``.
    The ledger is append-only, so interrupted or concurrent scans leave it consistent. It stores offsets only, never
    secret values.
    """

    spark: SparkSession
    folder: str

    def records(self, blobs: DataFrame | None = None) -> DataFrame:
        """Read the ledger records, optionally filtered to those whose ``blob`` appears in ``blobs``."""
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        records = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)
        return records if blobs is None else records.join(blobs, "blob", "left_semi")

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        max_broadcast_blobs: int = MAX_BROADCAST_BLOBS,
    ) -> DataFrame:
        """Scan file versions with ``rules``, replacing ``text`` with its hex ``blob`` hash and its ``findings``.

        The other columns identify the version, such as a path and a commit, and are preserved unless they are named
        ``blob`` or ``findings``. A finding has a ``kind``, the ``start`` and ``end`` of the match, and the
        ``value_start`` and ``value_end`` of the secret within it, as zero-based, end-exclusive code point offsets.
        Findings are sorted by start, then by rule order. Findings from older versions of a rule are not returned.

        Only (blob, rule version) pairs missing from the ledger are scanned, using one copy of the blob, and the results
        are appended. To handle skew, copies of a blob are salted by their other columns and heavily duplicated rows are
        deduplicated map-side, so a single text may make up any fraction of the history. With at most
        ``max_broadcast_blobs`` versions, the ledger is filtered by a broadcast join, so a small increment does not
        shuffle the records of the full history.

        Null text is treated as empty, and invalid UTF-8 bytes are replaced. Texts are never truncated. Duplicate rows
        each get their findings, other columns may be null, and empty input returns no rows.
        """
        if len({rule.kind for rule in rules}) < max(len(rules), 1):
            raise ValueError("need at least one rule, and no kind twice")
        rule_versions = array_literal([rule.version for rule in rules], "string")
        passthrough_columns = [
            versions[i]
            for i, name in enumerate(versions.columns)
            if name.lower() != "text"
        ]
        original = struct(*passthrough_columns or [lit("").alias("blob")]).alias(
            "original"
        )
        rows = versions.select(original, make_valid_utf8(text_or_empty()).alias("text"))
        rows = rows.withColumns(
            {"blob": unhex(sha2("text", 256)), "holder": xxhash64(to_json("original"))}
        )

        with stored_steps(self.spark) as store:
            version_index = materialize(rows.drop("text"))
            n_versions = version_index.count()
            blob_filter = (
                F.broadcast(version_index.select("blob"))
                if n_versions <= max_broadcast_blobs
                else None
            )
            applied_rules = (
                self.records(blob_filter)
                .groupBy("blob")
                .agg(flatten(collect_list("rules")).alias("seen"))
            )
            blobs = (
                version_index.groupBy("blob")
                .agg(F.min("holder").alias("holder"))
                .join(applied_rules, "blob", "left")
            )
            pending_mask = transform(
                rule_versions,
                lambda rule_version: ~array_contains(
                    coalesce_empty_array("seen"), rule_version
                ),
            )
            pending_blobs = store(
                blobs.select(*_BLOB_VERSION_KEYS, pending_mask.alias("due")).where(
                    array_max("due")
                )
            )
            if n_pending := pending_blobs.count():
                texts = _deduplicate_hot_rows(
                    rows.drop("original"), version_index, n_versions, store
                )
                texts = _join_blob_text(
                    pending_blobs, texts, broadcast=n_pending <= max_broadcast_blobs
                )
                texts.mapInArrow(
                    lambda batches: _scan_blobs(batches, rules), _LEDGER_SCHEMA
                ).write.parquet(self.folder, "append")

        joined = skew_join(
            version_index,
            materialize(self.findings(rules, blob_filter)),
            ["blob"],
            "left",
            spread_by="holder",
        )
        return restore_original_columns(
            joined, blob=lower(F.hex("blob")), findings=coalesce_empty_array("findings")
        )

    def findings(
        self,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        blobs: DataFrame | None = None,
    ) -> DataFrame:
        """Return the sorted, deduplicated ``findings`` for these exact rule versions, for each ``blob`` with any."""
        rule_versions = array_literal([rule.version for rule in rules], "string")
        kinds = array_literal([rule.kind for rule in rules], "string")
        finding_rows = self.records(blobs).select("blob", inline("findings"))
        finding_rows = finding_rows.withColumn(
            "number", array_position(rule_versions, col("rule")).cast("int")
        ).where("number > 0")
        finding = struct(
            element_at(kinds, col("number")).alias("kind"), *_SPAN_FIELDS
        ).alias("finding")
        sorted_findings = sort_array(collect_set(struct("start", "number", finding)))
        return finding_rows.groupBy("blob").agg(
            sorted_findings["finding"].alias("findings")
        )


def _deduplicate_hot_rows(
    texts: DataFrame, version_index: DataFrame, n_versions: int, store: MaterializeFn
) -> DataFrame:
    """Keep one row per hot key. The count threshold ensures fewer than :data:`MAX_BROADCAST_BLOBS` keys are hot."""
    key_counts = version_index.groupBy(*_BLOB_VERSION_KEYS).count()
    hot_keys = store(
        key_counts.where(
            col("count")
            > max(_MAX_TOLERATED_DUPLICATES, n_versions // MAX_BROADCAST_BLOBS)
        ).select(*_BLOB_VERSION_KEYS)
    )
    if hot_keys.isEmpty():
        return texts
    hot_rows, other_rows = (
        texts.join(F.broadcast(hot_keys), _BLOB_VERSION_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    return other_rows.unionByName(hot_rows.dropDuplicates(_BLOB_VERSION_KEYS))


def _join_blob_text(
    pending_blobs: DataFrame, texts: DataFrame, broadcast: bool
) -> DataFrame:
    """Join each pending blob to its ``text``, taken from the single version identified by ``holder``."""
    if broadcast:
        return repartition_for_compute(
            texts.join(F.broadcast(pending_blobs), _BLOB_VERSION_KEYS),
            *_BLOB_VERSION_KEYS,
        ).dropDuplicates(_BLOB_VERSION_KEYS)
    return (
        repartition_for_compute(texts, *_BLOB_VERSION_KEYS)
        .join(pending_blobs.hint("merge"), _BLOB_VERSION_KEYS)
        .dropDuplicates(_BLOB_VERSION_KEYS)
    )


def _scan_blobs(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    """Scan each blob with the rules flagged in its ``due`` mask and yield ledger records."""
    rule_versions = pa.array([rule.version for rule in rules])
    for batch in filter(len, batches):
        pending_mask = dense(batch["due"])
        findings = [[] for _ in range(len(batch))]
        for rule, rule_version, row_indices in zip(
            rules, rule_versions.to_pylist(), map(np.flatnonzero, pending_mask.T)
        ):
            for text_index, *span in rule.find(batch["text"].take(row_indices)):
                findings[row_indices[text_index]].append((rule_version, *span))
        applied_rules = pa.ListArray.from_arrays(
            np.append(0, pending_mask.sum(axis=1).cumsum()),
            rule_versions.take(np.nonzero(pending_mask)[1]),
        )
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        yield pa.record_batch(
            {"blob": batch["blob"], "rules": applied_rules, "findings": findings_array}
        )
