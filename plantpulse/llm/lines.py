"""Quality rules: measures of a text, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import let, one_spaced, spaces, stored
from plantpulse.sources.tables import read_table

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate once more than this share of a host's documents, and at
# least so many documents, hold it.
MAX_LINE_SHARE = 0.01
MIN_LINE_DOCUMENTS = 20
# A document is depleted when less than this share of its lines' characters is left.
MIN_KEPT_SHARE = 0.2
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of ``words`` inside a run of ``width`` words that occurs twice or more in the array.

    Runs are compared by 64-bit hash. Sorting them by hash brings equal ones
    together, so the work grows with n log n in a text's length.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width)))
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def ranked_starts(ranked: Column) -> Column:
        def twice(run: Column, i: Column) -> Column:
            return run["hash"].eqNullSafe(F.get(ranked, i - 1)["hash"]) | run["hash"].eqNullSafe(
                F.get(ranked, i + 1)["hash"]
            )

        return F.sort_array(F.transform(F.filter(ranked, twice), lambda run: run["at"]))

    def starts(hashes: Column, repeated: Column) -> Column:
        """Where the repeated runs start: looked up in a short list, else found by sorting."""
        places = F.sequence(F.lit(0), F.size(hashes) - 1)
        few = F.filter(places, lambda i: F.array_contains(repeated, F.get(hashes, i)))
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(repeated) <= 50, few).otherwise(let(F.sort_array(runs), ranked_starts))

    def counted(hashes: Column) -> Column:
        repeated = let(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, i: h.eqNullSafe(F.get(s, i - 1)))))
        return let(
            repeated, lambda found: F.when(F.size(found) == 0, 0).otherwise(let(starts(hashes, found), covered))
        )

    def hashed(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - width)
        runs = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) < width, 0).otherwise(let(runs, counted))

    return let(words, hashed)


def text_measures(text: Column) -> Column:
    """Counts over a whole text, as a struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")

    def measures(words: Column) -> Column:
        found = (
            F.when(words == "", 0).otherwise(spaces(words) + 1),
            F.length(words) - spaces(words),
            F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
            let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))),
            repeated_window_words(F.split(words, " ")),
        )
        return F.struct(*[measure.cast("long").alias(name) for name, measure in zip(MEASURES, found, strict=True)])

    return let(one_spaced(text), measures)


def _hashed_lines(text: Column) -> Column:
    """Hash and length of every line of a text; the hash of a line without a word is null.

    Letters are lower-cased and outer white space goes first.
    """
    return F.transform(
        F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"),
        lambda line: let(
            F.btrim(line, F.lit(WHITE)),
            lambda s: F.struct(F.when(s != "", F.xxhash64(s)).alias("line"), F.length(s).alias("chars")),
        ),
    )


def _host() -> Column:
    return F.coalesce("source", F.lit("")).alias("host")


def frequent_lines(
    docs: DataFrame,
    max_share: float = MAX_LINE_SHARE,
    min_documents: int = MIN_LINE_DOCUMENTS,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Lines (host, line) in more than ``max_share`` of a host's documents and in over ``min_documents``.

    Documents that consist of the same lines count once, and those listed in
    ``repeats`` (doc_id) not at all. Hosts are values of ``source``; a null is a
    host of its own.
    """
    sizes = docs.groupBy(_host()).agg(F.count("*").alias("host_documents"))
    # Hashes take the place of texts before anything is shuffled.
    counted = docs.select("doc_id", _host(), _distinct_lines(F.col("text")).alias("lines"))
    if repeats is not None:
        counted = counted.join(repeats.select("doc_id").distinct(), "doc_id", "left_anti")
    held = counted.select("host", F.explode("lines").alias("held")).select("host", "held.*")
    often = held.groupBy("host", "line").agg(F.count_distinct("document").alias("documents"))
    often = often.where(F.col("documents") > min_documents).join(sizes, "host")
    return often.where(F.col("documents") > max_share * F.col("host_documents")).select("host", "line", "documents")


def _distinct_lines(text: Column) -> Column:
    """The hashes of a text's lines, each once and with the hash of them all."""
    hashes = F.filter(F.transform(_hashed_lines(text), lambda line: line["line"]), lambda line: line.isNotNull())
    return let(
        F.array_sort(F.array_distinct(hashes)),
        lambda lines: let(
            F.xxhash64(lines), lambda whole: F.transform(lines, lambda line: F.struct(line.alias("line"), whole.alias("document")))
        ),
    )


def clean_documents(
    docs: DataFrame,
    max_share: float = MAX_LINE_SHARE,
    min_documents: int = MIN_LINE_DOCUMENTS,
    min_kept: float = MIN_KEPT_SHARE,
    with_text: bool = False,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Apply the quality rules to ``docs`` (doc_id, text, source).

    Returns doc_id, the measures of :func:`text_measures`, base_failed (too few
    words, or too many of them repeated), removed_chars (of lines that too many of the
    host's documents share, see :func:`frequent_lines`) and kept, which is false for a
    document that fails the base rules or is depleted by those removals. ``with_text`` adds
    all input columns as the struct ``doc`` and ``clean_text``, the text without the
    removed lines.

    A null or empty text has no words and is not kept. Repeated rows are judged alike.
    Other columns are left alone.
    """
    frequent = frequent_lines(docs, max_share, min_documents, repeats)
    # A host has at most 1 / max_share times as many of them as lines in a document.
    shared = stored(frequent.groupBy("host").agg(F.collect_set("line").alias("shared")), "frequent_lines")
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])

    def line_chars(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: F.array_contains("shared", line["line"]))
        return F.struct(chars(lines).alias("all"), chars(removed).alias("removed"))

    carried = [F.struct(*docs.columns).alias("doc")] if with_text else []
    judged = docs.select("doc_id", "text", _host(), *carried).join(shared, "host", "left")
    measured = judged.select(
        "*", text_measures(F.col("text")).alias("measures"), let(_hashed_lines(F.col("text")), line_chars).alias("chars")
    ).select("*", "measures.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("chars.removed", F.lit(0).cast("long"))
    return measured.select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        removed.alias("removed_chars"),
        (~failed & (removed <= (1 - min_kept) * F.col("chars.all"))).alias("kept"),
        *(["doc", _without(F.col("text"), F.col("shared")).alias("clean_text")] if with_text else []),
    )


def _without(text: Column, shared: Column) -> Column:
    """A text without the lines whose hashes are in ``shared``; a null list removes none."""
    pairs = F.arrays_zip(F.split(text, "\n").alias("text"), _hashed_lines(text).alias("hashed"))
    left = F.filter(pairs, lambda pair: ~F.coalesce(F.array_contains(shared, pair["hashed"]["line"]), F.lit(False)))
    return F.when(shared.isNull(), text).otherwise(F.array_join(F.transform(left, lambda pair: pair["text"]), "\n"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return clean_documents(read_table(spark, folder, "documents"))
