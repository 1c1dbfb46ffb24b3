"""Find secrets in text, and link the parts of credentials that lie apart.

Assigned secrets, access keys and long hexadecimal strings are reported
wherever they stand. Weak candidates (a bare access identifier, a random-looking
string, an endpoint) are common in clean text too; each is reported only where
complementary parts lie in the same scope, with at most ``LINK_DISTANCE`` characters between them.

Spans are code points from 0, the end exclusive. Everything runs as Spark SQL
expressions, joins-by-range being running windows over a text's parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.storage import checkpoint_root

# kind: (pattern, shortest match, group whose length counts). Listed in the order that breaks ties.
STRONG = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
WEAK = {
    "id": (r"\b[A-Z]{2,5}[0-9][A-Z0-9]{10,}\b|\bAKIA[A-Z0-9]{4,}\b", 8, 0),
    "blob": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]{0,39}[0-9])(?=[^A-Z]{0,39}[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}", 20, 0),
    "endpoint": (r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\s\"'<>]+", 10, 0),
}
KINDS = [*STRONG, *WEAK]
#: Parts of one credential lie at most this many characters apart, from the end of one to the start of the next.
LINK_DISTANCE = 400
#: Cheap tests that a text must pass before its pattern is run.
_HINTS = {
    "assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": "AKIA",
    "hex": r"[0-9a-f]{24}",
    "id": "[A-Z]{2}[0-9][A-Z0-9]{10}|AKIA",
    "blob": "[A-Za-z0-9+/_-]{20}",
    "endpoint": "://",
}


def _spans(kind: str, pattern: str, shortest: int, group: int) -> Column:
    """Matches of ``pattern`` as structs (start, kind, end); the text between matches tells where they lie."""
    text, regex = F.col("text"), F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    counted = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    steps = F.zip_with(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
        counted,
        lambda step, part: F.struct(
            F.char_length(step.gap).alias("gap"), F.char_length(step.match).alias("match"), F.char_length(part).alias("part")
        ),
    )
    none = F.lit([]).cast("array<struct<start:int,kind:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done.at + step.gap
        end = start + step.match
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = F.when(step.part >= shortest, F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(F.coalesce(end, start).alias("at"), F.coalesce(kept, done.spans).alias("spans"))

    hint = text.contains(_HINTS[kind]) if _HINTS[kind].isalnum() or kind == "endpoint" else text.rlike(_HINTS[kind])
    return F.when(hint, F.aggregate(steps, state, add, lambda done: done.spans)).otherwise(none)


def _linked(spans: DataFrame) -> DataFrame:
    """The strong spans, and the weak ones that a complementary part lies near."""
    # Of the parts that start no later, the one that ends last is nearest; of those that start no earlier, the first.
    before = Window.partitionBy("row_id").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row_id").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    part = {
        "identifier": F.col("kind").isin(KINDS.index("access"), KINDS.index("id")),
        "secret": F.col("kind").isin(*(KINDS.index(k) for k in ("assign", "hex", "blob"))),
        "endpoint": F.col("kind") == KINDS.index("endpoint"),
    }

    def near(is_part: Column) -> Column:
        ended = F.max(F.when(is_part, F.col("end"))).over(before) >= F.col("start") - LINK_DISTANCE
        starts = F.min(F.when(is_part, F.col("start"))).over(after) <= F.col("end") + LINK_DISTANCE
        return F.coalesce(ended, F.lit(False)) | F.coalesce(starts, F.lit(False))

    spans = spans.withColumns({name: near(is_part) for name, is_part in part.items()})
    complete = {
        "id": F.col("secret"),
        "blob": F.col("identifier"),
        "endpoint": F.col("identifier") & F.col("secret"),
    }
    keep = F.col("kind") < len(STRONG)
    for kind, condition in complete.items():
        keep = keep | ((F.col("kind") == KINDS.index(kind)) & condition)
    return spans.where(keep)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the secrets of every whole text, one row per input row.

    ``spans``: structs (start, kind, end, name) in order of start, then kind,
    where kind is a position in ``KINDS``. A weak span that a strong one of the
    same text covers is left out. A null or empty text has none.
    """
    checkpoint_root(docs.sparkSession)
    rules = {**STRONG, **WEAK}
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    found = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
        .select("doc_id", *(_spans(kind, *rule).alias(kind) for kind, rule in rules.items()))
        .withColumn("strong", F.concat(*STRONG))
        .select(
            "doc_id",
            F.concat("strong", F.filter(F.concat(*WEAK), lambda w: ~F.exists(
                "strong", lambda s: (s.start < w.end) & (w.start < s.end)))).alias("spans"),
        )
        .withColumn("row_id", F.monotonically_increasing_id())
        .checkpoint()  # row ids stay as they are from here on
    )
    weak = F.exists("spans", lambda s: s.kind >= len(STRONG))
    several = found.where(weak).select("row_id", F.inline("spans"))
    linked = _linked(several).groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    empty = F.lit([]).cast("array<struct<start:int,kind:int,end:int>>")
    spans = F.when(weak, F.coalesce("linked", empty)).otherwise(F.col("spans"))
    return found.join(linked, "row_id", "left").select("doc_id", F.array_sort(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
