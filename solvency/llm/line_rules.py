"""Quality rules for documents, with lines that too many documents of a host share.

Navigation bars, licence notes and slogans repeat over a host's documents.
Normalised lines are hashed, and a line is frequent where many different
documents of one host hold it.  Frequent lines are removed, and a document of
which little remains is rejected, as are those that fail rules on the text
alone.  Copies of a document count once, so that its own lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words.
BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: A line is frequent from so many different documents of a host on, however large the host.
MIN_DOCUMENTS = 10
#: A document is rejected where less than this share of its characters remains.
MIN_REMAINING = 0.3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds counts of each whole text: words, their characters, symbols, repeats.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in 8-word windows found at least twice.  A
    missing or empty text has zeros.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    names = docs.columns
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    df = docs.select(
        *names,
        F.filter(F.split(body, BLANKS), lambda w: w != "").alias("_words"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0).alias("_lines"))
    df = df.select(
        *names, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    window = ", ".join(f"_hashes[i + {k}]" for k in range(WINDOW))
    df = df.withColumn("_windows", F.expr(
        f"if(n_words < {WINDOW + 1}, array(), transform(sequence(0, size(_hashes) - {WINDOW}), i -> xxhash64({window})))"
    )).drop("_hashes")
    # Windows are compared by 64-bit hashes.  Sorted with their places, equal ones
    # become neighbours; only texts that repeat a window pay for the sort.
    df = df.withColumn("_ordered", F.expr("""
        if(size(array_distinct(_windows)) = size(_windows), null,
           array_sort(transform(_windows, (w, i) -> struct(w, i))))""")).drop("_windows")
    df = df.withColumn("_places", F.expr("""
        array_sort(transform(filter(sequence(0, size(_ordered) - 1), k ->
            k > 0 and _ordered[greatest(k - 1, 0)].w = _ordered[k].w
            or k < size(_ordered) - 1 and _ordered[least(k + 1, size(_ordered) - 1)].w = _ordered[k].w),
            k -> _ordered[k].i))""")).drop("_ordered")
    covered = F.expr(f"""
        aggregate(_places, struct(0L as words, -{WINDOW} as last), (sum, place) ->
            struct(sum.words + least({WINDOW}, place - sum.last) as words, place as last), sum -> sum.words)""")
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def line_key(line: Column, host: Column) -> Column:
    """A hash of the host and the line, in lower case without outer blanks."""
    return F.xxhash64(host, F.lower(F.btrim(line, F.lit(" \t\r"))))


def _keyed_lines(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, the host, and each line's key and length; a missing host is a host of its own."""
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    lines = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r"))) > 0)
    return docs.select(F.col("doc_id").alias("_doc"), F.xxhash64(site).alias("host"), F.transform(
        lines, lambda x: F.struct(line_key(x, site).alias("key"), F.length(x).alias("chars"))).alias("lines"))


def frequent_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Keys of lines that too many different documents of one host hold.

    Documents are different unless all their lines have the same keys in the same order.
    """
    lines = _keyed_lines(docs, host).where("size(lines) > 0").withColumn("kind", F.xxhash64("lines.key"))
    return (lines.select("host", "kind", F.explode(F.array_distinct("lines.key")).alias("key")).distinct()
            .groupBy("host", "key").agg(F.count("*").alias("holders")).where(f"holders >= {MIN_DOCUMENTS}").select("key"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """All columns of ``docs``, the statistics, and the verdict; columns of these names are replaced.

    ``base_failed`` tells of the rules on the text alone, ``kept`` of all, and
    ``clean_text`` is the text without frequent lines.  Rows with the same id
    share the lines removed; rows without an id lose none.
    """
    removed = (_keyed_lines(docs, host).select("_doc", F.inline("lines")).join(frequent_lines(docs, host), "key")
               .groupBy("_doc").agg(F.sum("chars").alias("_removed"), F.collect_set("key").alias("_keys")))
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    rated = with_statistics(docs).withColumn("_chars", F.length(F.col("text").cast("string")))
    rated = rated.join(removed, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    depleted = F.coalesce(F.col("_chars") - F.col("_removed") < MIN_REMAINING * F.col("_chars"), F.lit(False))
    clean = F.when(F.col("_keys").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda x: ~F.array_contains("_keys", line_key(x, site))), "\n"))
    # One condition over both sides of the join: Spark would repeat the statistics in a filter of its own.
    return (rated.withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(depleted, False).otherwise(~F.col("base_failed")))
            .withColumn("clean_text", clean).drop("_chars", "_removed", "_keys"))
