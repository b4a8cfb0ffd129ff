"""Quality rules for documents and for the hosts that they come from.

A document fails by itself when it has too few words or repeats itself too
much. A host (the ``source`` column) fails when too large a share of its
documents does. Small hosts have unreliable shares, so each share is shrunk
towards the corpus by a beta prior whose mean and strength are estimated from
how much the hosts differ. Documents of a failed host go too. In a corpus where
most documents fail, a host fails only if it is clearly worse than the corpus.

Everything runs as built-in column functions; a document's rules are evaluated
inside its own row, so no text is shuffled.

Defined cases: a NULL text has no words and fails. Documents without a host are
judged by their own rules only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import attach_groups, checked_side, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host fails from this shrunk share of failing documents on.
MAX_HOST_FAILURE = 0.5
# A failed host's share of good documents is below this part of the corpus-wide share.
MAX_HOST_GOOD = 0.75

_SYMBOLS = "#*$%&|<>"
# A place in a text fits this many bits: a string holds at most 2**31 bytes, a word and its space take two.
_PLACE_BITS = 30


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the struct column ``__rules`` with each text's measures and verdict.

    Its fields: ``n_words``; ``word_chars``, characters inside words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words inside
    three-word sequences that occur more than once; and ``base_failed``.
    """
    text = F.coalesce("text", F.lit(""))
    # Each step reads the one before more than once, so each is a column of its own.
    steps = docs.withColumn("__words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    # Windows are sorted as single numbers, a short hash above the place; equal hashes lie side by side.
    steps = steps.withColumn(
        "__windows",
        F.expr(
            "sort_array(transform(slice(__words, 1, greatest(size(__words) - 2, 0)),"
            f" (w, i) -> shiftleft(xxhash64(w, __words[i + 1], __words[i + 2]), {_PLACE_BITS}) | i))"
        ),
    )
    # Only these few are then compared by their full hash.
    same = f"shiftright(w, {_PLACE_BITS}) = shiftright(get(__windows, k %s 1), {_PLACE_BITS})"
    steps = steps.withColumn("__close", F.expr(f"filter(__windows, (w, k) -> {same % '+'} OR {same % '-'})"))
    steps = steps.withColumn(
        "__places",
        F.expr(
            f"sort_array(transform(transform(__close, w -> int(w & {(1 << _PLACE_BITS) - 1})),"
            " i -> struct(xxhash64(__words[i], __words[i + 1], __words[i + 2]) AS h, i AS i)))"
        ),
    )
    steps = steps.withColumn(
        "__again",
        F.expr("filter(__places, (p, k) -> p.h = get(__places, k - 1).h OR p.h = get(__places, k + 1).h).i"),
    )
    without = reduce(lambda rest, sign: F.replace(rest, F.lit(sign), F.lit("")), _SYMBOLS, text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = steps.withColumn("__lines", lines)
    repeated = F.expr("size(array_distinct(flatten(array(__again, transform(__again, i -> i + 1), transform(__again, i -> i + 2)))))")
    steps = steps.withColumn(
        "__rules",
        F.struct(
            F.size("__words").cast("long").alias("n_words"),
            F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(without)).cast("long").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            repeated.cast("long").alias("n_repeat_words"),
        ),
    )
    failed = (F.col("__rules.n_words") < MIN_WORDS) | (
        100 * F.col("__rules.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("__rules.n_words")
    )
    return steps.withColumn("__rules", F.col("__rules").withField("base_failed", failed)).drop(
        "__words", "__windows", "__close", "__places", "__again", "__lines"
    )


def host_verdicts(docs: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: ``docs``, ``failures``, the shrunk ``failure_rate`` and ``host_failed``.

    The prior is a beta distribution with the corpus-wide rate as its mean. Its
    strength follows from the variance between hosts that chance alone does not
    explain; if none is left, every host gets the corpus-wide rate.
    """
    hosts = (
        docs.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias(host))
        .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.col(failed).cast("long")).alias("failures"))
    )
    hosts = stored(hosts, "host-failures")
    n, k, count, square = hosts.agg(
        F.sum("docs"), F.sum("failures"), F.count(F.lit(1)), F.sum(F.col("failures") * F.col("failures") / F.col("docs"))
    ).first()
    mean = k / n if n else 0.0
    chance = mean * (1 - mean)
    between = (square / n - mean * mean) - chance * count / n if n else 0.0
    strength = max(1.0, chance / between - 1) if between > 0 else float(max(n or 0, 1)) ** 2
    rate = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    bad = (F.least("failure_rate", F.col("failures") / F.col("docs")) >= MAX_HOST_FAILURE) & (
        1 - F.col("failure_rate") < MAX_HOST_GOOD * (1 - mean)
    )
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", bad)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed``,
    ``kept``, and the host's shrunk ``host_failure_rate``."""
    rules = stored(with_measures(docs).select("doc_id", F.col("source").alias("host"), "__rules.*"), "rule-measures")
    hosts = host_verdicts(rules, "host", "base_failed")
    return attach_groups(rules, hosts, "host", "docs").select(
        *[c for c in rules.columns if c != "host"],
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass their own and their host's rules, columns unchanged."""
    flagged = with_measures(docs).withColumn("__failed", F.col("__rules.base_failed")).drop("__rules")
    flagged = stored(flagged, "flagged-documents")
    hosts = host_verdicts(flagged, "source", "__failed").where("host_failed")
    failed_hosts = checked_side(hosts.select(F.col("source").alias("__host")))
    passed = flagged.where(~F.col("__failed")).drop("__failed")
    return passed.join(failed_hosts, F.col("source") == F.col("__host"), "left_anti")
