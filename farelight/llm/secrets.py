"""Secrets in documents: known forms, and strings that a compressor finds new.

Keys, access ids and hexadecimal digests have forms that patterns catch.
Other secrets stand in a sensitive context ("client_key: ...") and look like
nothing around them.  For such a candidate the scan measures how many bytes
it adds to the compressed text around it, with a compressor primed with the
corpus's own identifiers: names and words compress, random strings don't.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.llm.texts import id_and_text, kept_in_worker, read_documents, slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: What makes a context sensitive, in lower case.
SENSITIVE = ("auth", "bearer", "cred", "key", "passw", "private", "pwd", "secret", "signature", "token")
#: A whole name that holds one of them, so that each name is tried once, and the string after it.
_CANDIDATE = re.compile(rf"""(?<![a-z_])(?=[a-z_]*(?:{"|".join(SENSITIVE)}))[a-z_]++["'\x20:=]{{1,6}}([a-z0-9+/_.=-]{{12,}})""", re.I | re.A)
_IDENTIFIER = re.compile(r"""([A-Za-z_][A-Za-z_.]{2,60})["']?\x20*[:=(]""", re.A)
#: Characters around a candidate that it is measured against, on each side.
CONTEXT = 200
#: Compressed bytes that each character of a secret adds at least.
NOVELTY = 0.85


class NoveltyMeter:
    """Marginal compressed size of a string, given its surroundings and a dictionary of identifiers."""

    def __init__(self, identifiers: bytes):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=19)
        self._size = lambda data, c=zstandard.ZstdCompressor(dict_data=primed): len(c.compress(data))

    def novelty(self, candidate: str, around: str) -> float:
        """Bytes that each character of ``candidate`` adds to the compressed text around it."""
        known = around.encode()
        return (self._size(known + candidate.encode()) - self._size(known)) / len(candidate)


def secret_spans(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in order; ``kind`` is a place in ``KINDS``, ``end`` is exclusive."""
    lowered = text.lower()
    sensitive = any(word in lowered for word in SENSITIVE)
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if sensitive else []
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if sensitive:
        known = sorted(spans)
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(1)
            if any(a < end and start < b for a, _, b in known):
                continue
            around = text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT]
            if meter.novelty(match[1], around) >= NOVELTY:
                spans.append((start, 3, end))
    return sorted(spans)


def identifier_dictionary(docs: DataFrame, size: int = 100_000) -> bytes:
    """The identifiers that most documents assign or call, the commonest last, in at most ``size`` bytes.

    Every document is read; names with digits are left out, so that a secret
    repeated across documents can't enter.
    """
    def run(batches):
        for _, texts in slices(batches):
            names = [name for text in texts if "=" in text or ":" in text or "(" in text
                     for name in set(_IDENTIFIER.findall(text))]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    counts = id_and_text(docs).mapInArrow(run, "name string").groupBy("name").count()
    common = counts.orderBy(F.desc("count"), "name").limit(size // 4).collect()
    names, left = [], size
    for row in common:
        left -= len(row.name) + 1
        if left < 0:
            break
        names.append(row.name)
    return "\n".join([*names[::-1], *SENSITIVE]).encode()


def _shared_dictionary(docs: DataFrame) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (array of ``kind``, ``start``, ``end`` in characters, in order) of every whole text.

    A null or empty text has an empty array; repeated rows stay.
    """
    shared = _shared_dictionary(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        meter = kept_in_worker(NoveltyMeter, shared.value)
        for doc_ids, texts in slices(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t, meter)] for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(found, pa.list_(span))],
                                             ["doc_id", "secrets"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; ``n_chars``, if there, follows the new text.

    All rows and columns stay; a null text stays null.
    """
    shared = _shared_dictionary(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        meter = kept_in_worker(NoveltyMeter, shared.value)
        return texts.map(lambda text: _masked(text, secret_spans(text, meter), mark), na_action="ignore")

    clean = docs.withColumn("text", masked("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _masked(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of known form, and all spans as ``kind:start:end``."""
    found = find_secrets(read_documents(spark, folder))
    known = F.filter("secrets", lambda s: s.kind != "novel")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
