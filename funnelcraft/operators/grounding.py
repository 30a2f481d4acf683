"""Check that figures quoted in written briefs come from the metrics they cite.

A brief is grounded when every figure in it matches some accepted spelling
of a number in the metrics document it cites. The work is four table steps:

* ``extract_numbers``: one row per numeric token of each brief;
* ``metric_facts``: each document flattened to typed leaf values;
* ``allowed_numbers``: every accepted spelling of every fact;
* ``ungrounded_numbers``: tokens of each brief matching none of the
  spellings of its own document, found with a semi join on
  (doc_id, spelling) and an anti join, so no brief or document is ever
  gathered in one place.

Only the JSON walk runs in Python, as an Arrow-batched function over the
document column; everything else is Spark expressions.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.functions.batches import slices
from funnelcraft.functions.rounding import exact_rate

# An unsigned number: a digit, then digits or commas, then optionally a point
# and digits. (?U) makes \d match every Unicode decimal digit.
NUMBER_PATTERN = r"(?U)\d[\d,]*(?:\.\d+)?"


def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, from the Unicode tables."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()


def ascii_digits(c: Column) -> Column:
    """The text with every Unicode decimal digit replaced by its ASCII digit."""
    return F.translate(c, _DIGITS_FROM, _DIGITS_TO)


def _trim_zeros(c: Column) -> Column:
    """Trailing zeros, then a trailing point, removed."""
    return F.regexp_replace(F.regexp_replace(c, "0+$", ""), "\\.$", "")


def extract_numbers(texts: DataFrame, key: str = "brief_id", text: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per numeric token of each text: key, 1-based position, raw token, comma-free form.

    Columns in ``keep`` are carried along beside the key.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(NUMBER_PATTERN), 0)
    return (texts.filter(F.col(text).isNotNull())
            .select(key, *keep, F.posexplode(found).alias("position", "token"))
            .select(key, *keep, (F.col("position") + 1).cast("int").alias("position"), "token",
                    F.regexp_replace("token", ",", "").alias("plain")))


class _Fact(NamedTuple):
    """A leaf of a document as it is reported: its kind and its text."""

    kind: str
    value: str


def _plain(text: str) -> _Fact | None:
    """A number with point or exponent as the shortest plain decimal that reads back to the same double."""
    x = float(text)
    return _Fact("float", np.format_float_positional(x, trim="0")) if np.isfinite(x) else None


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parsed(doc: str | None) -> list:
    """The document's root in a list of one, numbers as facts; an empty list if it can't be read."""
    try:
        return [json.loads(doc, parse_int=lambda text: _Fact("int", "0" if text == "-0" else text), parse_float=_plain, parse_constant=_not_json)]
    except (TypeError, ValueError, RecursionError):
        return []


def _leaves(doc: str | None) -> list[_Fact]:
    """Typed leaf values of one JSON document; booleans and nulls have none."""
    out, stack = [], _parsed(doc)
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            stack.extend(node.values())
        elif isinstance(node, list):
            stack.extend(node)
        elif isinstance(node, _Fact):
            out.append(node)
        elif isinstance(node, str):
            out.append(_Fact("text", node.encode("utf-8", "replace").decode()))  # half a surrogate pair can't be stored
    return out


def _facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct facts of each document beside its key, for batches of keys and documents.

    A document's facts take many times its size in memory, so only a slice of a batch is walked at a time.
    """
    for batch in slices(batches, 1):
        rows, kinds, values = [], [], []
        for row, doc in enumerate(batch.column(1)):
            for kind, value in dict.fromkeys(_leaves(doc.as_py())):
                rows.append(row)
                kinds.append(kind)
                values.append(value)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                         [batch.schema.names[0], "kind", "value"])


@F.arrow_udf(T.BooleanType())
def is_readable(docs: pa.Array) -> pa.Array:
    """Whether each text is a JSON document that facts can be taken from."""
    return pa.array([bool(_parsed(doc.as_py())) for doc in docs], pa.bool_())


def metric_facts(docs: DataFrame, key: str = "doc_id", doc: str = "doc_json") -> DataFrame:
    """Distinct (key, kind, value) leaves of each document; booleans and nulls give none.

    Integers are reported as written, however long. Other numbers are plain decimals with a
    point; one too large for a double gives no fact. A document that isn't JSON, or is nested
    too deeply to be read, has no facts.
    """
    facts = T.StructType([docs.schema[key], T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
    return docs.select(key, doc).mapInArrow(_facts, facts).distinct()


def _fixed(x: Column, places: int) -> Column:
    """A double fixed to ``places`` decimals, rounding its exact binary value half to even."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def _with_commas(digits: Column) -> Column:
    """Text of digits with commas between thousands, whatever its length."""
    return F.reverse(F.regexp_replace(F.reverse(digits), r"(\d{3})(?=\d)", "$1,"))


def allowed_numbers(facts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every accepted spelling of every fact, one row per distinct (key, spelling).

    int: as written, absolute, absolute with thousands commas. float: as
    written, absolute, absolute fixed to 0-2 places and, when at most 1,
    a hundred times it fixed to 0-2 places. text: each numeric token with
    and without commas. A spelling with a point also counts with trailing
    zeros and then a trailing point removed. One pass over the facts.
    """
    v = F.col("value")
    absolute = F.regexp_replace(v, "^-", "")
    x = F.abs(v.cast("double"))
    pct = x * F.lit(100.0)
    small = x <= F.lit(1.0)
    text_tokens = F.flatten(F.transform(F.regexp_extract_all(v, F.lit(NUMBER_PATTERN), 0),
                                        lambda t: F.array(t, F.regexp_replace(t, ",", ""))))
    per_kind = (
        F.when(F.col("kind") == "int",
               F.array(v, absolute, _with_commas(absolute)))
        .when(F.col("kind") == "float",
              F.array(v, absolute, _fixed(x, 0), _fixed(x, 1), _fixed(x, 2),
                      F.when(small, _fixed(pct, 0)), F.when(small, _fixed(pct, 1)),
                      F.when(small, _fixed(pct, 2))))
        .when(F.col("kind") == "text", text_tokens))
    s = F.col("spelling")
    return (facts.select(key, F.explode(per_kind).alias("spelling"))
            .select(key, F.explode(F.array(s, F.when(s.contains("."), _trim_zeros(s)))).alias("spelling"))
            .filter(F.col("spelling").isNotNull())
            .distinct())


def checked_figures(texts: DataFrame, strict: bool = False,
                    key: str = "brief_id", ref: str = "doc_id") -> DataFrame:
    """Numeric tokens of each text that the grounding check looks at.

    Integers below 100 are skipped. Each row keeps the token, its comma-free
    form and its zero-trimmed form (with ``strict`` trimmed only after a point).
    """
    tokens = extract_numbers(texts, key, keep=(ref,))
    plain = F.col("plain")
    value = ascii_digits(plain)
    skipped = ~plain.contains(".") & (F.length(F.regexp_replace(value, "^0+", "")) <= 2)
    trimmed = (F.when(plain.contains("."), _trim_zeros(plain)).otherwise(plain) if strict
               else _trim_zeros(plain))
    return tokens.filter(~skipped).select(key, ref, "token", plain, trimmed.alias("trimmed"))


def ungrounded_numbers(briefs: DataFrame, spellings: DataFrame, strict: bool = False,
                       key: str = "brief_id", ref: str = "doc_id") -> DataFrame:
    """Per brief with text: distinct figures matching no spelling of its document, sorted.

    Integers below 100 are skipped. A token is grounded when its raw form,
    comma-free form or zero-trimmed form is an accepted spelling of the cited
    document; with ``strict`` the zeros are trimmed only after a point.
    """
    texts = briefs.filter(F.col("text").isNotNull()).select(key, ref, "text")
    cands = checked_figures(texts, strict, key, ref)
    forms = cands.select(key, ref, "token",
                         F.explode(F.array_distinct(F.array("token", "plain", "trimmed"))).alias("spelling"))
    grounded = (forms.join(spellings.select(F.col(ref), "spelling").distinct(), [ref, "spelling"], "left_semi")
                .select(key, "token").distinct())
    missing = cands.select(key, "token").distinct().join(grounded, [key, "token"], "left_anti")
    per_brief = missing.groupBy(key).agg(F.sort_array(F.collect_list("token")).alias("ungrounded"))
    return (texts.select(key).join(per_brief, key, "left")
            .select(key, F.coalesce(F.col("ungrounded"), F.array().cast("array<string>")).alias("ungrounded"))
            .withColumn("n_ungrounded", F.size("ungrounded").cast("int")))


# Output allowance and request budget per provider when the provider has no row.
DEFAULT_MAX_TOKENS = 1500
DEFAULT_TOKEN_BUDGET = 8000


def provider_of(model: Column) -> Column:
    """The provider part of ``provider/model``, or the whole name without a slash."""
    return F.substring_index(model, "/", 1)


def grounding_drift(briefs: DataFrame, docs: DataFrame) -> DataFrame:
    """Share of ungrounded figures per model provider and month of writing.

    Providers are compared case-insensitively. The share is ungrounded over
    checked figures (distinct per brief, integers below 100 skipped); briefs
    without text count as briefs but add no figures. Every step is a keyed
    aggregate or join, and the result has one row per (provider, month).
    """
    spellings = allowed_numbers(metric_facts(docs))
    texts = briefs.filter(F.col("text").isNotNull()).select("brief_id", "doc_id", "text")
    checked = (checked_figures(texts).select("brief_id", "token").distinct()
               .groupBy("brief_id").agg(F.count(F.lit(1)).alias("n_checked")))
    bad = ungrounded_numbers(briefs, spellings).select("brief_id", "n_ungrounded")
    found = docs.select("doc_id").distinct().select("doc_id", F.lit(True).alias("_found"))
    per_brief = (briefs.select("brief_id", "doc_id", "text",
                               F.lower(F.trim(provider_of(F.col("model")))).alias("provider"),
                               F.trunc(F.col("created_at"), "month").alias("month"))
                 .join(found, "doc_id", "left")
                 .join(checked, "brief_id", "left")
                 .join(bad, "brief_id", "left"))
    agg = per_brief.groupBy("provider", "month").agg(
        F.count(F.lit(1)).alias("briefs"),
        F.count("text").alias("briefs_with_text"),
        F.count_if(F.col("_found").isNull()).alias("briefs_citing_missing_doc"),
        F.coalesce(F.sum("n_checked"), F.lit(0)).cast("bigint").alias("checked_figures"),
        F.coalesce(F.sum("n_ungrounded"), F.lit(0)).cast("bigint").alias("ungrounded_figures"),
        F.count_if(F.col("n_ungrounded") == 0).alias("grounded_briefs"))
    return agg.select(
        "provider", "month", "briefs", "briefs_with_text", "briefs_citing_missing_doc",
        "checked_figures", "ungrounded_figures",
        exact_rate(F.col("ungrounded_figures"), F.col("checked_figures")).alias("ungrounded_share"),
        "grounded_briefs",
        exact_rate(F.col("grounded_briefs"), F.col("briefs_with_text")).alias("grounded_brief_share"))


def token_budget(briefs: DataFrame, docs: DataFrame, limits: DataFrame, instruction: str = "") -> DataFrame:
    """Size each brief's request and flag it when over its provider's budget.

    A request is the instruction plus the cited document's stored JSON; each
    message costs a quarter of its characters, rounded down. ``limits`` is a
    small lookup table joined by exact provider name.
    """
    from funnelcraft.functions.joins import bounded_broadcast
    doc_len = docs.select("doc_id", F.length("doc_json").alias("doc_chars"))
    base = (briefs.filter(F.col("doc_id").isNotNull())
            .select("brief_id", "doc_id", provider_of(F.col("model")).alias("provider"))
            .join(doc_len, "doc_id", "left"))
    lim = bounded_broadcast(limits.select("provider", "max_tokens", "token_budget"), 10000)
    inst_tokens = len(instruction) // 4
    input_tokens = (F.lit(inst_tokens).cast("bigint")
                    + F.floor(F.coalesce(F.col("doc_chars"), F.lit(0)) / 4).cast("bigint"))
    return (base.join(lim, "provider", "left")
            .select("brief_id", "provider", input_tokens.alias("input_tokens"),
                    F.coalesce(F.col("max_tokens"), F.lit(DEFAULT_MAX_TOKENS)).cast("int").alias("max_tokens"),
                    F.coalesce(F.col("token_budget"), F.lit(DEFAULT_TOKEN_BUDGET)).cast("int").alias("token_budget"))
            .withColumn("total_tokens", F.col("input_tokens") + F.col("max_tokens"))
            .withColumn("over_budget", F.col("total_tokens") > F.col("token_budget"))
            .select("brief_id", "provider", "input_tokens", "max_tokens", "total_tokens", "token_budget",
                    "over_budget"))


DEFAULT_INSTRUCTION = (
    "You are a product analyst. Write a short brief from the metrics document in the next "
    "message. Quote only figures that appear in it."
)


def build_prompts(docs: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Per document, the two request messages: the instruction and the document as compact JSON.

    Only white space outside strings is taken out, so keys keep their order and figures
    stay as written, as the grounding checks read them. A document that does not parse is
    passed on as stored and flagged.
    """
    parsed = F.try_parse_json(F.col("doc_json"))
    bare = F.regexp_replace("doc_json", r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]+', "$1")
    compact = F.when(parsed.isNotNull(), bare).otherwise(F.col("doc_json"))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(instruction).alias("content")),
        F.struct(F.lit("user").alias("role"), compact.alias("content")))
    return docs.select("doc_id", messages.alias("messages"), parsed.isNotNull().alias("valid_json"))


def judge_briefs(briefs: DataFrame, docs: DataFrame) -> DataFrame:
    """Per brief, the first rule that keeps it from going out, as ``status``; NULL if it passes them all.

    ``missing_text``: no text or only white space. ``missing_document``: the cited document
    doesn't exist. ``unreadable_document``: it isn't JSON. ``ungrounded_figures``: the text
    has a figure that the document doesn't.
    """
    found = docs.select("doc_id", is_readable("doc_json").alias("readable"))
    figures = ungrounded_numbers(briefs, allowed_numbers(metric_facts(docs))).select("brief_id", "n_ungrounded")
    status = (F.when(F.col("blank"), "missing_text").when(F.col("readable").isNull(), "missing_document")
              .when(~F.col("readable"), "unreadable_document").when(F.col("n_ungrounded") > 0, "ungrounded_figures"))
    blank = F.coalesce(F.col("text").rlike(r"(?U)\A\s*\z"), F.lit(True))
    return (briefs.select("brief_id", "doc_id", "created_at", blank.alias("blank"))
            .join(found, "doc_id", "left").join(figures, "brief_id", "left")
            .select("brief_id", "doc_id", "created_at", status.alias("status")))


def choose_briefs(judged: DataFrame) -> DataFrame:
    """Of the briefs that pass, publish the newest per document and mark the others as superseded.

    Of equally new ones the largest ``brief_id`` goes out. Takes the result of :func:`judge_briefs`.
    """
    newest = (judged.where(F.col("status").isNull()).groupBy("doc_id")
              .agg(F.max(F.struct("created_at", "brief_id")).alias("newest")).select(F.col("newest.brief_id").alias("brief_id"), F.lit("published").alias("chosen")))
    return judged.join(newest, "brief_id", "left").select("brief_id", "doc_id", F.coalesce("status", "chosen", F.lit("superseded")).alias("status"))
