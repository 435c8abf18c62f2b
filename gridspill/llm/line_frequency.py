"""Quality rules: word statistics of each text, and lines that too many documents of a host share.

Menus, notices and licence lines recur across the documents of a host. Each
line is normalised and hashed, the distinct documents of its host that hold it
are counted, and lines in too large a share of them are removed. A document that loses most
of its text that way is rejected, as is one that fails the basic rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill.llm.tables import SPACES, text_key, without_spaces

SPLIT_WORDS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Share of a host's distinct documents that may hold a line before it counts as boilerplate.
MAX_SHARE = 0.05
# As many documents may hold a line on any host, however small.
MAX_DOCUMENTS = 5
# Share of its characters that a document must keep.
MIN_LEFT = 0.3


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPLIT_WORDS), "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def normal_line(line: Column) -> Column:
    """Hash of a line in lower case, without white space and with all digits alike.

    Lines without letters are hashed as they are, as numbers are all they say.
    """
    alike = F.translate(F.lower(line), "123456789" + SPACES, "0" * 9)
    return F.xxhash64(F.when(line.rlike(r"\p{L}"), alike).otherwise(line))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window found at least twice; ``windows`` has a hash for each window start."""
    placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    n = F.size(windows)
    pairs = F.zip_with(F.slice(placed, 1, n - 1), F.slice(placed, 2, n - 1), lambda a, b: F.when(
        a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    twice = F.array_distinct(F.flatten(pairs))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(F.array_sort(twice), zero, lambda done, i: F.struct(
        (i + WINDOW).alias("end"), (done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n")))
    # Most texts repeat no window, which a set tells without sorting.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Word statistics per row: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    A line counts as duplicate when it has a word and equals an earlier line of
    its text. A missing text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = lines_with_words(text)
    visible = F.char_length(without_spaces(text))
    split = docs.select("doc_id", text_key(text).alias("text_key"), "text",
                        F.transform(words(text), lambda w: F.xxhash64(w)).alias("hashes"),
                        visible.alias("word_chars"),
                        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    n = F.size("hashes")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - WINDOW + 1)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    split = split.withColumn("windows", windows)
    return split.select("doc_id", "text_key", "text", n.cast("long").alias("n_words"),
                        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
                        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"))


def common_lines(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                 max_share: float = MAX_SHARE) -> DataFrame:
    """Per document with boilerplate: the hashes of those lines, and the characters they take.

    A line is boilerplate in more than a share ``max_share`` of its host's
    documents, if these are more than ``max_documents``.
    Returns ``(doc_id, text_key, lines, common_chars)``. Copies of a text count
    as one document, so a text isn't boilerplate for being copied. Documents
    without a host share one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    line = F.explode(F.transform(lines_with_words(text), lambda x: F.struct(
        normal_line(x).alias("line"), F.char_length(x).alias("chars")))).alias("l")
    name = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    found = (docs.select("doc_id", text_key(text).alias("text_key"), name, line)
             .select("doc_id", "text_key", "host", "l.*"))
    # One row per host.
    hosts = (docs.select(name, text_key(text).alias("text_key")).distinct()
             .groupBy("host").agg(F.count("*").alias("texts")))
    common = (found.groupBy("host", "line", "text_key").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > max_documents).join(F.broadcast(hosts), "host")
              .where(F.col("documents") > max_share * F.col("texts")).select("host", "line"))
    return (found.join(common, ["host", "line"])
            .groupBy("doc_id", "text_key", "line").agg(F.sum("chars").alias("chars"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"),
                                               F.sum("chars").alias("common_chars")))


def apply_quality_rules(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                        min_left: float = MIN_LEFT, max_share: float = MAX_SHARE) -> DataFrame:
    """Statistics, verdict and cleaned text per row of ``docs``.

    Adds to ``measure``'s columns ``base_failed`` (fewer than 20 words, or over
    30 % of them in repeated windows), ``common_chars`` (characters in removed
    lines), ``kept`` and ``clean_text`` (the text without those lines).

    Missing and empty texts have no words and fail. Repeated rows are judged
    each; a line repeated in one document counts once. An empty table gives no
    rows, and other columns are ignored.
    """
    measured = measure(docs).alias("m")
    common = common_lines(docs, host, max_documents, max_share).alias("c")
    same = F.col("m.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("m.text_key") == F.col("c.text_key"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    removed = F.coalesce("c.common_chars", F.lit(0))
    left = F.array_join(F.filter(F.split("m.text", "\n"),
                                 lambda x: ~F.array_contains(F.col("c.lines"), normal_line(x))), "\n")
    return measured.join(common, same, "left").select(
        "m.doc_id", "m.text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), removed.alias("common_chars"),
        (~failed & (removed <= (1 - min_left) * (F.col("word_chars") + F.col("n_words")))).alias("kept"),
        F.when(F.col("c.lines").isNull(), F.col("m.text")).otherwise(left).alias("clean_text"))
