"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: a number becomes ``<num>``, a unit after a number ``<unit>`` and a
capitalised word inside a sentence ``<name>``; all other words are lower-cased. Equal windows of
template words are candidates. What fills the placeholders must then fit together: along one
alignment each value of the question may stand for one value of the document only, as it does when
a question is asked again with new figures, and does not when two texts merely share a form.

Everything is an expression of built-in functions. A first pass looks up only every few windows of
each document, spaced so that no overlap of the wanted length can slip through, and takes any window
of the benchmark for a sign; all windows are compared only for the documents it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetrail.plans.storage import broadcast_if_small, materialize

#: Units that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs d kb mb gb tb w kw kwh v a hz "
    "inches feet yards miles meters metres kilometers kilometres grams kilograms pounds ounces liters litres "
    "seconds minutes hours days weeks months years dollars cents euros percent degrees"
).split()
_NAME = "\u0001"


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    min_words: int = 13,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_col``, n_windows, n_changed.

    An item is found when the document repeats ``min_words`` of its words in a row, or all of it if
    it is shorter, up to consistently changed placeholders; n_windows counts the item's windows that
    were found and n_changed the placeholder values that differ. Windows made mostly of placeholders
    show nothing by their form and count only where the words are the same. Items of fewer than ``window`` words are never found. Null and
    empty texts contain nothing; rows without an id are ignored.

    Texts all in small letters or all in capitals are searched too; names count as plain words there.

    Items with one template are looked up as one form, however many there are; their own values are
    compared once a document is known to hold the form.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    # In a text without capitals names are words like all others, so each item is also looked up as it reads there.
    items = items.unionByName(items.select("item", F.lower("text").alias("text")))
    items = items.dropDuplicates().select("item", _templates("text").alias("t")).where(F.size("t.template") >= window)
    items = materialize(items.select("item", F.xxhash64("t.template").alias("form"), "t.*").distinct(), "benchmark-items")
    telling = F.col("plain") * 2 > window
    # Windows that tell something meet by their template, the others by their words.
    key = F.when(telling, F.col("print")).otherwise(F.xxhash64("print", "slots")).alias("key")
    forms = items.dropDuplicates(["form", "word"]).select("form", F.inline(_cut(F.struct("template", "word"), window, 1, True)))
    forms = materialize(forms.select("form", "place", "print", key, telling.alias("telling")).distinct(), "benchmark-windows")
    prints = broadcast_if_small(materialize(forms.select("print").distinct(), "benchmark-prints"), 64 << 20)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    shortest = items.agg(F.min(F.size("template"))).first()[0] or window
    stride = max(1, min(min_words, shortest) - window + 1)
    seen = texts.select("id", _windows("text", window, stride, False)).select("id", F.explode("windows").alias("print"))
    hits = materialize(seen.join(prints, "print").select("id").distinct(), "documents-with-windows")

    close = texts.join(broadcast_if_small(hits, 64 << 20), "id")
    close = close.select("id", _windows("text", window, 1, True)).select("id", F.inline("windows").alias("at", "print", "plain", "slots"))
    close = close.select("id", "at", "slots", key)
    pairs = close.join(broadcast_if_small(forms.drop("print"), 64 << 20), "key").withColumn("shift", F.col("at") - F.col("place"))
    # What the document has for each placeholder, by the place of the word in the item.
    filled = F.expr("filter(transform(slots, (w, i) -> struct(place + i as at, w as word)), x -> x.word != '')")
    aligned = pairs.groupBy("id", "form", "shift").agg(
        F.collect_set(F.struct("place", "telling")).alias("places"),
        F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("telling"), filled)))).alias("told"),
    )
    asked = forms.groupBy("form").agg(F.count_if("telling").alias("asked"))
    known = materialize(items.join(asked, "form").select("form", "item", "asked", "word"), "benchmark-values")
    swaps = F.expr("array_distinct(transform(told, x -> struct(word[x.at] as slot, x.word as filled)))")
    aligned = aligned.join(broadcast_if_small(known, 64 << 20), "form").withColumn("swaps", swaps)
    fits = F.size("swaps") == F.size(F.array_distinct("swaps.slot"))
    changed = F.when(fits, F.expr("size(filter(swaps, x -> x.slot != x.filled))")).otherwise(0)
    differs = F.expr("transform(filter(filled, x -> word[x.at] != x.word), x -> x.at)")
    same = F.expr(f"filter(places, p -> not exists(differs, x -> x between p.place and p.place + {window - 1})).place")
    told = F.when(fits, F.expr("filter(places, p -> p.telling).place")).otherwise(F.array().cast("array<int>"))
    aligned = aligned.withColumn("differs", differs).select(
        "id", "item", "form", "asked", F.size("word").alias("words"), changed.alias("changed"), told.alias("told"), same.alias("same")
    )
    found = aligned.where((F.size("told") > 0) | (F.size("same") > 0)).groupBy("id", "item", "form", "words", "asked").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.concat("told", "same"))))).cast("long").alias("n_windows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("told")))).alias("n_told"),
        F.max("changed").cast("long").alias("n_changed"),
    )
    enough = F.col("n_windows") >= F.least(F.lit(min_words), "words") - window + 1
    # Of a question with other figures only the windows that tell something can be found.
    whole = (F.col("asked") > 0) & (F.col("n_told") >= F.col("asked"))
    found = found.where(enough | whole).groupBy("id", "item").agg(F.max("n_windows").alias("n_windows"), F.max("n_changed").alias("n_changed"))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_windows", "n_changed")


def _templates(text: str) -> Column:
    """Struct of template and word: what each word of the column stands for, and the word as it stands."""
    marked = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", _NAME)
    clean = F.trim(F.regexp_replace(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME}]+", " "))

    def typed(clean: Column) -> Column:
        out = F.regexp_replace(clean, rf"{_NAME}[^ ]+", "<name>")
        out = F.regexp_replace(out, r"(?<![^ ])[^ \d]*+\d[^ ]*+", "<num>")
        out = F.regexp_replace(F.lower(out), rf"(?<=<num> )(?:{'|'.join(UNITS)})(?![^ ])", "<unit>")
        return F.struct(F.split(out, " ").alias("template"), F.split(F.lower(clean), " ").alias("word"))

    return _once(clean, typed)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _windows(text: str, size: int, stride: int, with_slots: bool) -> Column:
    """The windows of a text column."""
    return _once(_templates(text), lambda words: _cut(words, size, stride, with_slots)).alias("windows")


def _cut(words: Column, size: int, stride: int, with_slots: bool) -> Column:
    """Hashes of the template windows at every ``stride``-th word; with their places and slots if asked for."""

    def window(at: Column) -> Column:
        template = F.slice(words["template"], at + 1, size)
        print_ = F.xxhash64(template)
        if not with_slots:
            return print_
        values = F.zip_with(
            template, F.slice(words["word"], at + 1, size), lambda t, w: F.when(t.startswith("<"), w).otherwise("")
        )
        plain = F.size(F.filter(template, lambda t: ~t.startswith("<")))
        return F.struct(at.alias("place"), print_.alias("print"), plain.alias("plain"), values.alias("slots"))

    places = F.sequence(F.lit(0), F.size(words["template"]) - size, F.lit(stride))
    return F.when(F.size(words["template"]) >= size, F.transform(places, window))
