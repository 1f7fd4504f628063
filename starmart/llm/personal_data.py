"""Personal data in texts: fixed forms, and identifiers that the words around them give away.

E-mail addresses, IP addresses, card and phone numbers have forms that patterns
and check digits tell. Other identifiers have no form of their own, but stand
among the same words, as in ``client no: K-2041`` or ``my account K-2041``. They
are found by bootstrapping: known entities are the seeds; patterns of words that
mostly surround known entities become trusted; what stands in a trusted pattern
becomes known, and raises other patterns that it stands in. Each value has
several patterns, from narrow to wide, and Spark scores them all over the whole
corpus. Only hashes of patterns and values are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.sources.workspace import Scratch

KINDS = ("email", "ip", "card", "phone")
# Kind of the identifiers found by the words around them.
LABELLED = "labelled"
# What a pattern needs to be trusted: known values, and their share.
KNOWN_VALUES = 3
TRUSTED = 0.5
# Values with a lower share of their places in trusted patterns, such as small numbers, tell nothing of other patterns.
TELLING = 0.1
SPAN = "struct<kind: string, start: int, end: int>"
FOUND = (f"spans array<{SPAN}>, labelled array<struct<patterns: array<string>, value: long, known: boolean, "
         "numbered: boolean, start: int, end: int>>")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_SIGN = re.compile(r"[:=#]")
_OPENING = re.compile(r"[ \t]*[\"'(]?")
_VALUE = re.compile(r"[^\s\"'()<>,;]*[^\s\"'()<>,;.!?]")
_NUMBERED = re.compile(r"(?<![^\s\"'()<>,;])[^\s\"'()<>,;0-9]*+[0-9][^\s\"'()<>,;]*+")
_BEFORE = re.compile(r"(?:([^\W\d_]+)\s+)?([^\W\d_]+)[\s\"'(<]*$")
_AFTER = re.compile(r"[\"')>]*\s+([^\W\d_]+)(?:\s+([^\W\d_]+))?")
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
_DIGIT = re.compile(r"[0-9]")
# How far from a value its words are looked for; the value itself may have any length.
_WORD_CHARS = 60


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``.

    Spans of one kind don't overlap; those that fail their check are dropped.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def value_keys(text: str, start: int, end: int) -> dict[int, int]:
    """Hash of ``text[i:end]`` for ``start`` and each i behind a sign, in linear time.

    Each hash covers the characters up to the next sign and the hash of what
    follows, so equal values have equal hashes wherever they stand.
    """
    keys, key, last = {}, b"", end
    for at in [*(m.end() for m in _SIGN.finditer(text, start, end) if m.end() < end)][::-1] + [start]:
        key = blake2b(text[at:last].encode("utf-8", "surrogatepass") + key, digest_size=8).digest()
        keys[at], last = int.from_bytes(key, "little", signed=True), at
    return keys


def _patterns(text: str, start: int, end: int, sign: int | None, numbered: bool) -> list[str]:
    """Patterns of the value at ``start``, behind the sign at ``sign`` if there is one."""
    at = start if sign is None else sign
    mark = "_" if sign is None else f"{text[sign]} _"
    before = _BEFORE.search(text[max(0, at - _WORD_CHARS):at].lower())
    after = _AFTER.match(text[end:end + _WORD_CHARS].lower()) if numbered else None
    out = []
    if before:
        out.append(f"{before[2]} {mark}")
        if before[1]:
            out.append(f"{before[1]} {before[2]} {mark}")
        if after:
            out.append(f"{before[2]} {mark} {after[1]}")
    if after and after[2]:
        out.append(f"_ {after[1]} {after[2]}")
    return out


def labelled_values(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[list[str], int, bool, bool, int, int]]:
    """(patterns, hash, known, numbered, start, end) of values that may be identifiers.

    These are the fixed forms, all that has a digit, and what stands behind a word
    and ``:``, ``=`` or ``#``. Patterns are the one or two words before the value,
    with the sign, the words on either side, and the two words after it, in lower
    case. A value is known if a span of a fixed form begins with it, and is then
    that whole span; signs alone are no value.
    """
    forms: dict[int, int] = {}
    for _, start, end in spans:
        forms[start] = max(end, forms.get(start, 0))
    signs = {_OPENING.match(text, m.end()).end(): m.start() for m in _SIGN.finditer(text)}
    out, covered, run_end, keys, last_sound, last_digit = [], 0, 0, {}, -1, -1
    for start in sorted({*forms, *signs, *(m.start() for m in _NUMBERED.finditer(text))}):
        if start < covered:
            continue
        if start >= run_end and (run := _VALUE.match(text, start)):
            run_end, keys = run.end(), value_keys(text, start, run.end())
            last_sound, last_digit = (run_end - 1 - m.start() if (m := p.search(run[0][::-1])) else -1
                                      for p in (_LETTER_OR_DIGIT, _DIGIT))
        end, known = run_end, False
        if start in forms and (start not in keys or forms[start] >= run_end):
            end, known = forms[start], True
            key = value_keys(text, start, end)[start]
        elif start in keys and start <= last_sound:
            key = keys[start]
        else:
            continue
        covered = max(covered, forms.get(start, 0))
        numbered = known or start <= last_digit
        if patterns := _patterns(text, start, end, signs.get(start), numbered):
            out.append((patterns, key, known, numbered, start, end))
    return out


def found_in(text: Column) -> Column:
    """Struct (see ``FOUND``) of the fixed forms and labelled values of each text; NULL has none."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        value = [("patterns", pa.list_(pa.string())), ("value", pa.int64()), ("known", pa.bool_()),
                 ("numbered", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]
        kinds = pa.struct([("spans", pa.list_(pa.struct(span))), ("labelled", pa.list_(pa.struct(value)))])
        for texts in batches:
            rows = []
            for t in texts:
                text = t.as_py() or ""
                spans = fixed_forms(text)
                rows.append({"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans], "labelled": [
                    dict(zip(("patterns", "value", "known", "numbered", "start", "end"), v))
                    for v in labelled_values(text, spans)]})
            yield pa.array(rows, kinds)

    return find(text)


def trusted_patterns(values: DataFrame) -> DataFrame:
    """(pattern) of the hashes of patterns that mostly surround known values.

    ``values`` has the columns of ``FOUND``'s labelled, repeats allowed. A value is
    known if it has a fixed form or stands in a trusted pattern; a pattern is
    trusted for the share of known ones among its different values. This goes on
    until no further pattern becomes trusted.
    """
    scratch = Scratch(values.sparkSession, "patterns")
    links = (values.select("value", F.xxhash64("patterns").alias("place"), F.explode("patterns").alias("words"))
             .select("value", "place", F.xxhash64("words").alias("pattern")))
    forms = scratch.save(values.filter("known").select("value").distinct(), "forms")
    known, trusted = forms, forms.select(F.col("value").alias("pattern")).limit(0)
    for step in count():
        support = (links.join(known, "value").groupBy("pattern").agg(F.count_distinct("value").alias("known"))
                   .filter(F.col("known") >= KNOWN_VALUES).join(trusted, "pattern", "left_anti"))
        fresh = scratch.save(
            links.join(support, "pattern").groupBy("pattern", "known").agg(F.count_distinct("value").alias("values"))
            .filter(F.col("known") >= TRUSTED * F.col("values")).select("pattern"), f"fresh{step}")
        if fresh.isEmpty():
            return trusted
        trusted = scratch.save(trusted.union(fresh), f"trusted{step}")
        reached = (links.join(trusted, "pattern").groupBy("value")
                   .agg(F.count_distinct("place").alias("trusted_places")))
        telling = (links.join(reached, "value").groupBy("value", "trusted_places")
                   .agg(F.count_distinct("place").alias("places"))
                   .filter(F.col("trusted_places") >= TELLING * F.col("places")).select("value"))
        known = scratch.save(forms.union(telling).distinct(), f"known{step}")


def labelled_spans(found: DataFrame) -> DataFrame:
    """(text_key, extra): for texts with identifiers in trusted patterns, their spans.

    ``found`` has text_key, a hash of the text, and the column labelled of ``FOUND``.
    Only values with a digit count.
    """
    rows = found.select("text_key", F.explode("labelled").alias("v")).select("text_key", "v.*")
    fresh = (rows.filter("numbered and not known").select("text_key", "start", "end", F.explode("patterns").alias("words"))
             .withColumn("pattern", F.xxhash64("words")))
    return (fresh.join(trusted_patterns(rows), "pattern")
            .groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct(
                F.lit(LABELLED).alias("kind"), "start", "end"))).alias("extra")))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id_column``, spans, extra) of every row: fixed forms, and identifiers in trusted patterns.

    Both are arrays of (kind, start, end) in code points, end exclusive. NULL and
    empty texts have none; repeated rows are searched each for itself.
    """
    scratch = Scratch(documents.sparkSession, "personal")
    text = F.col(f"`{text_column}`")
    found = scratch.save(documents.select(
        F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_key"), found_in(text).alias("f"))
        .select("id", "text_key", "f.spans", "f.labelled"), "found")
    return (found.drop("labelled").join(labelled_spans(found), "text_key", "left")
            .select(F.col("id").alias(id_column), "spans",
                    F.coalesce("extra", F.array().cast(f"array<{SPAN}>")).alias("extra")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stays whole."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for t, f in zip(texts, found):
                text, parts, at = t.as_py(), [], 0
                for s in sorted(f.as_py() or (), key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
                    at = max(at, s["end"])
                out.append("".join(parts) + text[at:] if text else text)
            yield pa.array(out, pa.string())

    return redact(text, spans)


def redact_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with all personal data in ``text_column`` replaced by its kind; other columns stay."""
    text = F.col(f"`{text_column}`")
    scratch = Scratch(documents.sparkSession, "redaction")
    found = scratch.save(documents.select(F.xxhash64(text).alias("text_key"), found_in(text).alias("f"))
                         .select("text_key", "f.spans", "f.labelled")
                         .filter("size(spans) > 0 or size(labelled) > 0").dropDuplicates(["text_key"]), "found")
    spans = (found.join(labelled_spans(found), "text_key", "left")
             .select("text_key", F.concat("spans", F.coalesce("extra", F.array().cast(f"array<{SPAN}>"))).alias("spans"))
             .filter("size(spans) > 0"))
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                             F.xxhash64(text).alias("text_key"))
    clean = keyed.join(spans, "text_key", "left").select(
        "row", redacted(F.col("row")[text_column], F.col("spans")).alias("clean"))
    return clean.select(*[F.col("clean").alias(c) if c == text_column else F.col("row")[c].alias(c)
                          for c in documents.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind and all spans of personal data in the texts of ``documents``."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    kinds = ", ".join(f"'{k}'" for k in (*KINDS, LABELLED))
    ordered = (f"transform(array_sort(transform(concat(spans, extra), s -> struct(s.start as start, "
               f"array_position(array({kinds}), s.kind) as place, s.end as end, s.kind as kind))), s -> s)")
    counts = [f"cast(size(filter(spans, s -> s.kind = '{k}')) as long) n_{k}" for k in KINDS]
    return find_personal_data(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", *counts, f"sha2({listed('spans')}, 256) base_sha256", f"{listed(ordered)} spans")
