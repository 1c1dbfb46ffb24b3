"""Find documents that hold benchmark questions, also edited or with other numbers, names or units.

Numbers, names and units become typed placeholders in documents and questions
alike. Windows of the resulting templates are hashed and joined. Where enough
windows of a question lie in one stretch of a document, the values behind the
placeholders are compared: each value of the question must have been replaced
by the same value everywhere, or the text only has the question's form.

Questions too short or too full of placeholders for such windows are found as
they stand, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.storage import checkpoint_root

#: Words of a template window.
WIDTH = 8
#: Words of a window that must not be placeholders.
_FIXED_WORDS = 4
#: The share of a question's windows that a document must hold.
MIN_SHARE = 0.5
#: Rows of a small table sent to every executor at most (three numbers each); beyond, a shuffle join does the same.
_BROADCAST_ROWS = 1_000_000

_LETTER = r"[\p{L}\p{M}]"
# Repeated groups give nothing back (*+): otherwise a run of thousands of parts would use up the task's stack.
_NUMBER = r"\p{N}++(?:[.,:]\p{N}++)*+"
_CAPITALISED = rf"\p{{Lu}}[\p{{Ll}}\p{{M}}]++(?!{_LETTER})"
_NAME = rf"(?<!{_LETTER}){_CAPITALISED}(?:\s{{1,2}}{_CAPITALISED})*+"
_UNITS = "%|mm|cm|km|kg|mg|ml|lb|lbs|oz|ft|mph|kmh|usd|eur|m|g|l|s|h|" \
    "meters?|metres?|miles?|grams?|kilograms?|liters?|litres?|seconds?|minutes?|hours?|days?|dollars?|euros?|cents?"
_UNIT = rf"(?<=\p{{N}}\s|\p{{N}})(?i:{_UNITS})(?!{_LETTER})"
# Placeholders are single digits, which no other word of a template can be.
_NUMBER_MARK, _NAME_MARK, _UNIT_MARK = "0", "1", "2"


def _words(text: Column) -> Column:
    """The words of ``text`` as its template has them: one for each number, unit and run of names."""
    return F.regexp_extract_all(text, F.lit(f"{_NAME}|{_UNIT}|{_NUMBER}|{_LETTER}+"), F.lit(0))


def template(text: Column) -> Column:
    """``_words`` of ``text``, lower-cased, with placeholders.

    A name is a run of capitalised words, a unit a unit word after a number. The
    first word of a sentence counts as a name too, since nothing tells them apart.
    """
    marked = F.regexp_replace(text, _NUMBER, _NUMBER_MARK)
    marked = F.regexp_replace(marked, _NAME, _NAME_MARK)
    # Only a number's mark may stand before a unit, not a name's.
    marked = F.regexp_replace(marked, _UNIT.replace(r"\p{N}", _NUMBER_MARK), f" {_UNIT_MARK} ")
    return F.regexp_extract_all(F.lower(marked), F.lit(rf"{_LETTER}+|\p{{N}}"), F.lit(0))


def _plain_words(text: Column) -> Column:
    """Single words, numbers and per cent signs of ``text``, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}+|{_NUMBER}|%"), F.lit(0))


def _hashes(words: Column, width: Column) -> Column:
    """Hashes of the windows of ``width`` words; null where there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, width)))
    return F.when(F.size(words) >= width, hashes)


def _windows(words: Column) -> Column:
    """Hashes of the windows of WIDTH words."""
    # A lambda, so that the words are found once.
    return F.get(F.transform(F.array(words), lambda words: _hashes(words, F.lit(WIDTH))), F.lit(0))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def _spoken(words: Column) -> Column:
    """``words`` as one lower-case string with single spaces, also around it."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.array_join(words, " ")), r"\s+", " "), F.lit(" "))


def _consistent(words: Column, form: Column, runs: Column, passage: Column) -> Column:
    """Whether each value behind a placeholder of a question has one counterpart in ``passage``.

    ``runs``: structs (start, ats), nearest first: the question's windows ``ats``
    lie in ``passage`` shifted by ``start``. Words outside of them aren't compared.
    """
    marks = F.array(*map(F.lit, (_NUMBER_MARK, _NAME_MARK, _UNIT_MARK)))
    places = F.filter(F.sequence(F.lit(0), F.size(form) - 1), lambda i: F.array_contains(marks, F.get(form, i)))

    def pair(i: Column) -> Column:
        holds = F.filter(runs, lambda run: F.exists(run.ats, lambda at: (at <= i) & (i < at + WIDTH)))
        value = F.get(passage, F.get(holds, F.lit(0)).start + i)
        return F.struct(F.lower(F.get(words, i)).alias("q"), F.lower(value).alias("p"))

    pairs = F.array_distinct(F.filter(F.transform(places, pair), lambda pair: pair.p.isNotNull()))
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda pair: pair.q)))


def _copies(docs: DataFrame, questions: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of documents that hold one of ``questions`` word for word; None without questions.

    Every length that occurs among the questions costs a pass over a document's words.
    """
    words = _plain_words(F.col("text"))
    wanted = questions.select("item_id", F.size(words).alias("width"), F.xxhash64(words).alias("window")).where("width > 0").checkpoint()
    widths = [row.width for row in wanted.select("width").distinct().collect()]
    if not widths:
        return None

    def all_hashes(words: Column) -> Column:
        none = F.lit([]).cast("array<bigint>")
        each = F.transform(F.array(*map(F.lit, widths)), lambda width: F.coalesce(_hashes(words, width), none))
        return F.array_distinct(F.flatten(each))

    held = docs.select("doc_id", F.explode(F.get(F.transform(F.array(words), all_hashes), F.lit(0))).alias("window"))
    return held.join(_small(wanted), "window").select("doc_id", "item_id").distinct()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, exact): documents that hold a question of ``benchmark``.

    ``benchmark``: (item_id, text). ``share`` is the part of the question's
    template windows found in one stretch of the document, where words added or
    left out may shift them by up to half the question's length; ``exact`` tells
    whether the stretch has the question word for word. A question without a
    usable window, as all those of fewer than WIDTH words, is found only word for
    word, whatever its length: one of a single word is in every text with that
    word. Rows without an id, a text or any word match nothing. Repeated rows
    give one result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    questions = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .where("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates(["item_id"])
        .select("item_id", "text", _words(F.col("text")).alias("words"), template(F.col("text")).alias("form"))
    )
    fixed = F.size(F.filter(F.slice("form", F.col("at") + 1, F.lit(WIDTH)), lambda word: ~word.rlike(r"^\p{N}$")))
    windows = (
        questions.select("item_id", "form", F.posexplode(_windows(F.col("form"))).alias("at", "window"))
        .where(fixed >= _FIXED_WORDS).select("item_id", "at", "window").checkpoint()
    )
    totals = questions.select("item_id", F.size("form").alias("length")).join(
        windows.groupBy("item_id").agg(F.count(F.lit(1)).alias("total")), "item_id")
    # Half a question's length is one unit of the order.
    stretch = Window.partitionBy("doc_id", "item_id").orderBy(2 * F.col("start") / F.col("length")).rangeBetween(-1, 1)
    n = F.size(F.array_distinct(F.flatten("runs.ats")))
    found = (
        docs.select("doc_id", F.posexplode(_windows(template(F.col("text")))).alias("place", "window"))
        .join(_small(windows), "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.collect_set("at").alias("ats"))
        .join(totals, "item_id")
        .withColumn("runs", F.collect_list(F.struct("start", "ats")).over(stretch))
        .where(n >= MIN_SHARE * F.col("total"))
        .select("doc_id", "item_id", "start", "runs", (n / F.col("total")).alias("share"))
        .checkpoint()
    )
    # Only the stretches found are read again, word by word.
    nearest = F.transform(F.array_sort(F.transform("runs", lambda run: F.struct(
        F.abs(run.start - F.col("start")).alias("off"), run.start.alias("start"), run.ats.alias("ats")))),
        lambda run: F.struct(run.start.alias("start"), run.ats.alias("ats")))
    begin = F.greatest(F.col("start"), F.lit(0))
    around = F.slice("passage", begin + 1, F.greatest(F.size("words") + F.col("start") - begin, F.lit(0)))
    leaks = (
        docs.join(_small(found), "doc_id").join(questions.drop("text"), "item_id")
        .withColumn("passage", _words(F.col("text")))
        .withColumn("exact", F.contains(_spoken(around), _spoken(F.col("words"))))
        .where(F.col("exact") | _consistent(F.col("words"), F.col("form"), nearest, F.col("passage")))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.max("exact").alias("exact"))
        .select("doc_id", "item_id", "share", "exact")
    )
    copies = _copies(docs, questions.join(totals, "item_id", "left_anti"))
    if copies is None:
        return leaks
    return leaks.unionByName(copies.withColumns({"share": F.lit(1.0), "exact": F.lit(True)}))
