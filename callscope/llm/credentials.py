"""Secrets in texts: certain ones by pattern, weak ones by the company they keep.

Assignments of secrets, access key ids and long hexadecimal strings are reported wherever they
occur. A random-looking token alone is weak evidence: it is reported as a secret only when an
access identifier (a named account or an access key id) and an endpoint (a URL or host with a
port) lie in the same scope, that is within ``REACH`` characters of it. Then the identifier and
endpoint parts beside it are reported too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import map_batches
from callscope.sources.tables import materialize, read_table

#: Characters between parts that still belong together.
REACH = 400
#: Bits per character that a random-looking token must have.
MIN_ENTROPY = 3.5

#: Certain kinds in the order in which equal positions are listed.
CERTAIN = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(
    r"""(?ai:(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
)
#: A host is only looked for where a dotted name begins, which keeps very long words cheap.
ENDPOINT = re.compile(
    r"""[a-z]{2,10}://[A-Za-z0-9][^\s"'<>]+"""
    r"""|(?<![A-Za-z0-9-])(?<![A-Za-z0-9-]\.)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+:[0-9]{2,5}"""
)
#: Scheme, user-info, host and path, rest of a URL. A password may hold slashes, unlike what follows a port.
URL = re.compile(r"([a-z]+://)((?:[^/?#]*|[^/?#@:]*:(?![0-9]{2,5}/)[^?#@]*)@)?([^?#]*)(.*)")
#: At least 20 characters; plus signs and slashes may be escaped as in URLs.
TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_%-]{20})(?:[A-Za-z0-9+/_-]++|%2[BFbf])++(?<=[A-Za-z0-9+/_%-]{20})"
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and then by kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], CERTAIN.index(s[0])))


def is_mixed(token: str) -> bool:
    """Digits, small and capital letters together."""
    return bool(re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token))


def looks_random(token: str) -> bool:
    """Digits, small and capital letters together, spread over many different characters."""
    n = len(token)
    return is_mixed(token) and -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= MIN_ENTROPY


def without_address(endpoint: str) -> str:
    """``endpoint`` with blanks for all but its user-info, query and fragment, which may hold secrets."""
    url = URL.fullmatch(endpoint)
    if not url:
        return " " * len(endpoint)
    scheme, user, address, rest = url.groups("")
    return " " * len(scheme) + user + " " * len(address) + rest


def weak_parts(text: str) -> list[tuple[str, int, int]]:
    """Identifiers, endpoints and random-looking tokens, none of which is telling alone.

    A token may lie inside an endpoint, but not in its host or path.
    """
    if not any(is_mixed(m[0]) for m in TOKEN.finditer(text)):
        return []
    apart = ENDPOINT.sub(lambda m: without_address(m[0]), text)
    secrets = [("secret", *m.span()) for m in TOKEN.finditer(apart) if looks_random(m[0])]
    if not secrets:
        return []
    found = [("identifier", *m.span()) for p in (IDENTIFIER, ACCESS) for m in p.finditer(text)]
    return found + [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] + secrets


def link_parts(parts: DataFrame) -> DataFrame:
    """The ``parts`` (``text_key``, ``kind``, ``start``, ``end``) that complement each other.

    An interval join over scopes: every part lies in all scope-sized bins that it covers, and asks
    the bins from ``REACH`` before its start to ``REACH`` behind its end how near the parts of each
    other kind come. Only the outermost ends per kind and bin matter for that, so a bin full of
    parts joins as one row. A secret needs an identifier and an endpoint in reach; these need a
    linked secret in reach.
    """
    part = ["text_key", "kind", "start", "end"]
    bin_of = lambda place: F.floor(place / REACH).cast("int")

    def bins(margin: int) -> Column:
        return F.explode(F.sequence(bin_of(F.col("start") - margin), bin_of(F.col("end") + margin)))

    def near(rows: DataFrame, others: DataFrame) -> DataFrame:
        """``rows`` with ``kinds``: the kinds of ``others`` that come within reach."""
        edges = others.withColumn("at", bins(0)).groupBy("text_key", "at", F.col("kind").alias("other")).agg(
            F.min("start").alias("low"), F.max("end").alias("high")
        )
        gap = F.greatest(F.col("low") - F.col("end"), F.col("start") - F.col("high"))
        return (
            rows.withColumn("at", bins(REACH)).join(edges, ["text_key", "at"]).filter(gap <= REACH)
            .groupBy(*part).agg(F.collect_set("other").alias("kinds"))
        )

    secrets, rest = parts.filter("kind = 'secret'"), parts.filter("kind != 'secret'")
    linked = near(secrets, rest).filter(F.size("kinds") == 2).select(*part)
    return linked.union(near(rest, linked).select(*part)).distinct()


def scan(docs: DataFrame, columns: str = "doc_id long") -> DataFrame:
    """``columns``, ``text_key``, ``certain`` spans and ``weak`` parts of each document.

    Null texts count as empty. ``text_key`` is a digest of the text where it has weak parts,
    else null; equal texts share it.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def convert(batch: pa.RecordBatch) -> list:
        keys, certain, weak = [], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            certain.append([dict(zip(("kind", "start", "end"), s)) for s in certain_spans(text)])
            weak.append([dict(zip(("kind", "start", "end"), s)) for s in weak_parts(text)])
            keys.append(hashlib.sha256(text.encode()).digest() if weak[-1] else None)
        return [*(batch.column(c) for c in names), keys, certain, weak]

    return map_batches(docs.select(*{*names, "text"}), f"{columns}, text_key binary, certain {SPANS}, weak {SPANS}", convert)


def linked_spans(scanned: DataFrame) -> DataFrame:
    """``(text_key, linked)``: the weak parts to report, per text that has any."""
    parts = scanned.filter("text_key is not null").select("text_key", F.inline("weak")).distinct()
    return link_parts(parts).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("linked")
    )


def redact(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every reported certain or linked secret replaced by ``[secret]``.

    Identifiers and endpoints stay readable. Overlapping spans become one replacement. Texts
    without secrets, null and empty ones stay as they are.
    """
    folder = new_run_dir(spark, "credentials")
    scanned = materialize(spark, scan(docs.filter("text is not null"), "text string").filter(
        "size(certain) > 0 or text_key is not null"
    ).select("text", "text_key", "certain", "weak"), f"{folder}/scanned")
    linked = linked_spans(scanned)
    hidden = F.concat("certain", F.filter(F.coalesce("linked", F.expr(f"cast(array() as {SPANS})")), lambda s: s.kind == "secret"))
    found = (
        scanned.join(linked, "text_key", "left").withColumn("hidden", hidden).filter("size(hidden) > 0")
        .select("text", "hidden").dropDuplicates(["text"])
    )

    def convert(batch: pa.RecordBatch) -> list:
        texts = batch.column("text").to_pylist()
        clean = []
        for text, spans in zip(texts, batch.column("hidden").to_pylist()):
            pieces, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if start >= at:
                    pieces += [text[at:start], "[secret]"]
                at = max(at, end)
            clean.append("".join([*pieces, text[at:]]))
        return [[hashlib.sha256(t.encode()).digest() for t in texts], clean]

    changed = map_batches(found, "_key binary, _clean string", convert)
    plain = F.struct(*docs.columns).alias("doc")
    joined = docs.select(plain).join(changed, F.col("_key") == F.unhex(F.sha2("doc.text", 256)), "left")
    return joined.select(*(
        F.coalesce("_clean", "doc.text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns
    ))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and a digest of the certain spans, and all spans as text."""
    folder = new_run_dir(spark, "credentials")
    scanned = materialize(spark, scan(read_table(spark, data_dir, "documents")), f"{folder}/scanned")
    order = {k: i for i, k in enumerate((*CERTAIN, "identifier", "secret", "endpoint"))}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    ranked = lambda spans: F.sort_array(F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), rank[s.kind].alias("rank"), s.kind.alias("kind"), s.end.alias("end"))
    ))
    shown = lambda spans: F.array_join(F.transform(ranked(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    every = F.concat("certain", F.coalesce("linked", F.expr(f"cast(array() as {SPANS})")))
    return scanned.join(linked_spans(scanned), "text_key", "left").select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(shown(F.col("certain")), 256).alias("base_sha256"), shown(every).alias("spans"),
    )
