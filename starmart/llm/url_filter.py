"""Allow or block URLs by host and path using a sorted array of rule digests.

Rules are compiled into flat files that are memory-mapped on each machine, so its workers share one
copy regardless of the number of rules, and the pages are never shuffled. Each combination of a
URL's host suffix and path prefix is hashed, the digests are looked up in batches with a vectorised
binary search, and every match is verified against the stored rule text.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    shiftright,
    translate,
    when,
    xxhash64,
)

from starmart import storage
from starmart.functions.columns import ColumnOrName
from starmart.llm.frames import AliasedFrame, to_utf8
from starmart.llm.words import HASH_SEED
from starmart.scratch import shared_folder, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PROBES_PER_SEARCH = 2**16

# Index file layout. Record i holds the offset and length of the rule text for digest i.
_RECORD_DTYPE = np.dtype([("start", "<i8"), ("length", "<i4"), ("blocks", "?")])
_INDEX_FILE_DTYPES = {
    "digests": np.dtype("<i8"),
    "records": _RECORD_DTYPE,
    "texts": np.dtype("u1"),
}


@dataclass(frozen=True)
class RuleIndex:
    """A handle to compiled rules, valid for the lifetime of the Spark application."""

    name: str
    longest_host: int
    path_lengths: tuple[int, ...]
    digest_bits: int

    def match(
        self, hosts: list[bytes], paths: list[bytes]
    ) -> list[tuple[str, bool] | None]:
        """Return the text and block flag of each URL's best matching rule, or None."""
        best_matches: list[tuple | None] = [None] * len(hosts)
        probes = self._probes(hosts, paths)
        while chunk := list(islice(probes, _PROBES_PER_SEARCH)):
            for probe_idx, is_blocked in self._find([key for _, _, key in chunk]):
                url_idx, host_length, key = chunk[probe_idx]
                rule = key.decode(errors="replace")
                best_matches[url_idx] = max(
                    best_matches[url_idx] or (),
                    (len(rule), is_blocked, host_length, rule),
                )
        return [best and (best[3], best[1]) for best in best_matches]

    def _probes(
        self, hosts: list[bytes], paths: list[bytes]
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield each URL's candidate keys, limited by the host and path lengths in the index."""
        for url_idx, (host, path) in enumerate(zip(hosts, paths)):
            host_suffix = (b"." + host)[-self.longest_host - 1 :]
            prefixes = [
                path[:length] for length in self.path_lengths if length <= len(path)
            ]
            for dot in re.finditer(rb"\.", host_suffix):
                domain = host_suffix[dot.end() :]
                for prefix in prefixes:
                    yield url_idx, len(domain), domain + prefix

    def _find(self, keys: list[bytes]) -> Iterator[tuple[int, bool]]:
        """Yield the position and block flag of each key that matches a rule."""
        digests, records, texts = (
            np.memmap(SparkFiles.get(f"{self.name}.{part}"), dtype, "r").view(
                np.ndarray
            )
            for part, dtype in _INDEX_FILE_DTYPES.items()
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(HASH_SEED)), np.uint64
        )
        key_digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        left = digests.searchsorted(key_digests, "left")
        right = digests.searchsorted(key_digests, "right")
        for key_idx in np.flatnonzero(left < right).tolist():
            for start, length, is_blocked in records[
                left[key_idx] : right[key_idx]
            ].tolist():
                if texts[start : start + length].tobytes() == keys[key_idx]:
                    yield key_idx, is_blocked


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to a `/`, `?` or `#`; empty if none."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path up to a `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def compile_rules(
    rules_df: DataFrame, max_bytes: int = 2**32, digest_bits: int = 64
) -> RuleIndex:
    """Build an index from rules (`host`, `path`, `verdict`) and distribute it to all executors.

    A null or empty path matches every path. Among duplicate rules, block takes precedence. Raises
    ValueError if a rule has no host, a path without a leading slash or a verdict other than allow
    or block, or if the index would exceed `max_bytes`. Lowering `digest_bits` causes more hash
    collisions but does not change the results.
    """
    spark = rules_df.sparkSession
    host, path = _ascii_lower(col("host")), coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    deduped_df = stage(
        rules_df.groupBy(to_utf8(host).alias("host"), to_utf8(path).alias("path")).agg(
            F.max(col("verdict") == BLOCK).alias("blocks"),
            F.min(is_valid.eqNullSafe(True)).alias("sound"),
        )
    )
    invalid_rule, index_bytes, longest_host, path_lengths = deduped_df.selectExpr(
        "min(string(concat(host, path))) FILTER (WHERE NOT sound)",
        f"nvl(sum(length(host) + length(path) + {8 + _RECORD_DTYPE.itemsize}), 0)",
        "nvl(max(length(host)), 0)",
        "sort_array(collect_set(length(path)))",
    ).first()
    if invalid_rule is not None:
        raise ValueError(
            f"the rule {invalid_rule!r} has no valid host, path or verdict"
        )
    if index_bytes > max_bytes:
        raise ValueError(
            f"the index would take {index_bytes} bytes on every machine; raise max_bytes"
        )

    # Executors added later also fetch these files, so they must outlive any scratch scope.
    folder = storage.TemporaryFolder(
        spark, shared_folder(spark), "starmart-url-rules"
    ).path
    name = posixpath.basename(folder)
    paths = [f"{folder}/{name}.{part}" for part in _INDEX_FILE_DTYPES]
    digest = shiftright(xxhash64("rule"), 64 - digest_bits).alias("digest")
    hashed_df = deduped_df.selectExpr("concat(host, path) AS rule", "blocks").select(
        "*", digest
    )
    schema = ", ".join(f"{part} binary" for part in _INDEX_FILE_DTYPES)
    segments_df = hashed_df.orderBy("digest").mapInArrow(_serialize_rules, schema)
    with ExitStack() as stack:
        writers = [stack.enter_context(storage.writing(spark, path)) for path in paths]
        _write_segments(segments_df.toLocalIterator(prefetchPartitions=True), *writers)
    for path in paths:
        spark.sparkContext.addFile(storage.qualify_path(spark, path))
    return RuleIndex(name, longest_host, tuple(path_lengths), digest_bits)


def apply_url_rules(
    pages_df: DataFrame, index: RuleIndex, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` and `verdict` as columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins; ties go to a blocking rule, then to the longer host. If no rule matches, as
    for a null, empty or malformed URL, `rule` is null and the verdict is `default`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")

    @arrow_udf("rule string, blocks boolean")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = index.match(hosts.to_pylist(), paths.to_pylist())
        return pa.array(matches, pa.struct({"rule": pa.string(), "blocks": pa.bool_()}))

    aliased = AliasedFrame(pages_df, url=url)
    df = aliased.rows.withColumns({"host": url_host("url"), "path": url_path("url")})
    df = df.withColumn("fit", match_rules(to_utf8("host"), to_utf8("path")))
    is_blocked = col("fit.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return aliased.restore(
        df, host="host", path="path", rule="fit.rule", verdict=verdict
    )


def _url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())


def _serialize_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of sorted rules into one row with a segment for each index file."""
    for batch in batches:
        texts = batch["rule"].to_pylist()
        records = np.zeros(len(texts), _RECORD_DTYPE)
        records["length"], records["blocks"] = (
            list(map(len, texts)),
            batch["blocks"].to_pylist(),
        )
        records["start"] = records["length"].cumsum() - records["length"]
        digests = batch["digest"].to_numpy().astype(_INDEX_FILE_DTYPES["digests"])
        parts = digests.tobytes(), records.tobytes(), b"".join(texts)
        yield pa.record_batch(
            {name: [part] for name, part in zip(_INDEX_FILE_DTYPES, parts)}
        )


def _write_segments(
    segments: Iterable[tuple[bytes, bytes, bytes]], *writers: Callable[[bytes], None]
) -> None:
    text_offset = 0
    for digests, packed_records, texts in segments:
        records = np.frombuffer(packed_records, _RECORD_DTYPE).copy()
        records["start"] += text_offset
        text_offset += len(texts)
        for write, part in zip(writers, (digests, records.tobytes(), texts)):
            write(part)
