"""Secret scans: find credentials in texts and tell live-looking ones from copied examples.

Assignments, access keys and long hexadecimal strings are reported wherever they stand.
Other random-looking strings are candidates.  Across the whole corpus it is counted in how
many repositories, and by how many owners, each value is found, in whichever of these forms.  One that few owners have
looks like a live credential, also where a document was copied a few times; one that many have
is an example that people copy, a checksum or a test vector.  Such a candidate is left alone,
and a value reported for its form is marked as copied.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.key_filter import KeyFilter
from contrail.llm.stored import stored, unused_name
from contrail.llm.text_arrays import text_function

#: In the order in which spans with one start are listed; the check says what a match must have.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: The part of a match that is the credential itself.
VALUE = {"assign": 2, "access": 0, "hex": 0}
LEAST = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: True}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: A candidate mixes digits with letters of both cases, and has so many bits for each character.
LEAST_ENTROPY = 3.5
#: A value that more owners have is a copied example; copies of one document reach a few owners.
MOST_OWNERS = 10
REDACTED = "<redacted>"

_FOUND = (
    "base array<struct<kind:string,start:int,end:int>>, "
    "values array<struct<kind:string,start:int,end:int,secret:binary>>"
)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_VALUE = pa.struct([*_SPAN, ("secret", pa.binary())])


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _looks_random(text: str) -> bool:
    kinds = any(map(str.isdigit, text)), any(map(str.islower, text)), any(map(str.isupper, text))
    return all(kinds) and _entropy(text) >= LEAST_ENTROPY


def spans_in(text: str) -> tuple[list[tuple[str, int, int, str]], list[tuple[str, int, int, str]]]:
    """The base spans of a text by start and kind, and the candidates that touch none of them; each with its value."""
    # A full stop may end an assignment's value, but no candidate has one.
    base = [
        (kind, *m.span(), m[VALUE[kind]].rstrip("."))
        for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if LEAST[kind](m)
    ]
    base.sort(key=lambda span: span[1])
    more = [("owned", *m.span(), m[0]) for m in CANDIDATE.finditer(text) if _looks_random(m[0])]
    # A candidate touches a base span if, of those that start before its end, the furthest reaches into it.
    starts, furthest = [span[1] for span in base], [0, *accumulate((span[2] for span in base), max)]
    return base, [c for c in more if furthest[bisect_left(starts, c[2])] <= c[1]]


def _scan(column: pa.Array) -> pa.Array:
    found = [spans_in(text or "") for text in column.to_pylist()]
    span = lambda x: dict(zip(("kind", "start", "end"), x))
    value = lambda x: span(x) | {"secret": hashlib.sha256(x[3].encode()).digest()}
    return pa.StructArray.from_arrays(
        [
            pa.array([list(map(span, base)) for base, _ in found], pa.list_(_SPAN)),
            pa.array([list(map(value, base + more)) for base, more in found], pa.list_(_VALUE)),
        ],
        names=["base", "values"],
    )


def find_secrets(documents: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Per document: ``base`` spans and ``spans``, which has the accepted candidates (kind ``owned``) too.

    ``copied`` has the base spans and candidates whose value so many owners have that it is an example.
    ``key`` is a hash of the document's id and text.  Positions count code points.  A null
    text has no spans; a missing repository or owner counts as one of its own.
    """
    scanned = documents.select(
        F.xxhash64("doc_id", "text").alias("key"),
        "doc_id",
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        text_function(_scan, _FOUND)(F.col("text")).alias("found"),
    )
    # Read twice below; the texts are scanned once, and each row keeps its number.
    scanned = stored(scanned.select(F.monotonically_increasing_id().alias("row"), "*", "found.*").drop("found"), "secret-scan")
    values = scanned.select("row", "repository", "owner", F.explode("values").alias("v")).select(
        "row", "repository", "owner", "v.*"
    )
    # One row for each secret, repository and owner, before the few remaining ones are counted.
    counted = (
        values.groupBy("secret", "repository", "owner").agg(F.lit(1).alias("seen"))
        .groupBy("secret")
        .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    )
    is_copied = F.col("owners") > MOST_OWNERS
    span = F.struct("kind", "start", "end")
    judged = (
        values.join(counted, "secret")
        .filter(is_copied | (F.col("kind") == "owned"))
        .groupBy("row")
        .agg(F.collect_list(F.when(~is_copied, span)).alias("added"), F.collect_list(F.when(is_copied, span)).alias("copied"))
    )
    by_place = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    everything = F.array_sort(F.concat("base", F.col("added")), by_place)
    # Sorted by all fields, as rows arrive in any order.
    copied = F.array_sort("copied", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).when(
        a["kind"] < b["kind"], -1).when(a["kind"] > b["kind"], 1).otherwise(0))
    return scanned.join(judged, "row", "left").select(
        "key", "doc_id", "base",
        F.when(F.size("added") > 0, everything).otherwise(F.col("base")).alias("spans"),
        F.coalesce(copied, F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("copied"),
    )


def redact_secrets(documents: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """The documents with every secret found replaced by ``<redacted>``; other texts stay as they are.

    Only rows that may hold a secret are joined with what was found; all others pass.
    """
    spans, key, same = (unused_name(documents, name) for name in ("spans", "key", "same_key"))
    found = find_secrets(documents, repository, owner).filter(F.size("spans") > 0)
    found = stored(found.groupBy("key").agg(F.any_value("spans").alias("spans")), "secrets")
    concerned = KeyFilter(found.select("key")).column(F.col(key))
    # Pieces between the spans; spans that overlap are one.
    cut = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda state, span: F.when(span["start"] < state["at"], F.struct(
            state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")
        )).otherwise(F.struct(
            F.concat(
                state["done"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED)
            ).alias("done"),
            span["end"].alias("at"),
        )),
        lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut)
    columns = [F.col(f"`{name}`") for name in documents.columns]
    marked = documents.withColumn(key, F.xxhash64("doc_id", "text")).withColumn(same, concerned)
    joined = marked.filter(F.col(same)).join(found.select(F.col("key").alias(key), F.col("spans").alias(spans)), key, "left")
    return joined.withColumn("text", text).select(*columns).union(marked.filter(~F.col(same)).select(*columns))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many base spans of each kind, a digest of them, all spans, and those of copied examples."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        listed(F.col("copied")).alias("copied_spans"),
    )


def run_secret_report(spark: SparkSession, folder: str) -> DataFrame:
    return secret_report(spark.read.parquet(f"{folder}/documents.parquet"))
