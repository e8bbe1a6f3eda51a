"""Accept or reject page addresses by rules and a character language model.

Rules decide the addresses they fit.  Those same addresses train two
variable-order Markov models over characters, one of accepted and one of
rejected addresses; every other address goes to the model under which it is
likelier, by the mean log-likelihood ratio per character against a calibrated
threshold.  Every sequence is a row of its own, so the models grow with the
addresses.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import saved

# Longest character sequence counted: up to four characters predict the fifth.
LONGEST = 5
# Weight of the shorter sequence's prediction, in observations.
SMOOTHING = 4.0
ALPHABET = 100
# Ratios are added as whole numbers of this part, so that their order changes nothing.
UNIT = 2.0**-32

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest ``host/path`` rule that fits, or null.

    A rule holds for its host and every subdomain, and for paths that start with its path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sequences(text: Column) -> Column:
    """For each character and the end, the sequence of ``LONGEST`` that ends there.

    The text starts after ``LONGEST - 1`` marks.
    """
    padded = F.concat(F.lit("^" * (LONGEST - 1)), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(starts, lambda i: F.substring(padded, i, F.lit(LONGEST)))


def markov_ratios(sequences: DataFrame) -> DataFrame:
    """Log-probability ratio of the last character of each distinct sequence.

    ``sequences`` has sequence and accepted, which is null where no verdict is
    known.  A length's prediction is smoothed towards the next shorter one's.  A
    sequence without a verdict takes the prediction of the longest end of it
    that has one.  Returns sequence and ratio.
    """
    counts = sequences.groupBy("sequence").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    counts = saved(counts)
    shorter = None
    for n in range(1, LONGEST + 1):
        own = counts.groupBy(F.right("sequence", F.lit(n)).alias("sequence")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        own = own.withColumn("before", F.left("sequence", F.lit(n - 1)))
        totals = own.groupBy("before").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        own = own.join(totals, "before")
        if shorter is None:
            own = own.withColumns({"p": F.lit(1 / ALPHABET), "q": F.lit(1 / ALPHABET)})
        else:
            tail = shorter.withColumnRenamed("sequence", "tail")
            own = own.withColumn("tail", F.right("sequence", F.lit(n - 1))).join(tail, "tail")
        seen = F.col("yes") + F.col("no") > 0
        smoothed = lambda count, total, prior: F.when(
            seen, (F.col(count) + SMOOTHING * F.col(prior)) / (F.col(total) + SMOOTHING)
        ).otherwise(F.col(prior))
        shorter = saved(own.select("sequence", smoothed("yes", "all_yes", "p").alias("p"), smoothed("no", "all_no", "q").alias("q")))
    return shorter.select("sequence", F.ln(F.col("p") / F.col("q")).alias("ratio"))


def mean_log_ratios(texts: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio per character of every text.

    Takes row (unique), text and accepted (null where no verdict is known), and
    returns row and mean.
    """
    placed = texts.select("row", "accepted", F.explode(_sequences(F.col("text"))).alias("sequence"))
    ratios = markov_ratios(placed.select("sequence", "accepted"))
    units = ratios.select("sequence", F.round(F.col("ratio") / UNIT).cast("long").alias("units"))
    found = placed.select("row", "sequence").join(units, "sequence")
    return found.groupBy("row").agg((F.sum("units") * UNIT / F.count("*")).alias("mean"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every url.  Takes page_id and url; other columns are ignored.

    ``rules`` maps ``host/path`` to allow or block.  Returns page_id, host,
    path, rule (null where none fits), verdict and score (the mean log ratio
    less the threshold; above 0 speaks for allowing).  The threshold lies
    between the classes' mean scores, at equal distance in standard deviations.
    Null and empty urls score like an address of no characters.  With rules of
    only one verdict in use there is nothing to compare, and the rest is allowed.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    text = F.regexp_replace("url", r"(?s)^.*?://", "")
    judged = judged.select("page_id", "host", "path", "rule", text.alias("text"), allowed.alias("accepted"))
    judged = saved(judged.withColumn("row", F.monotonically_increasing_id()))

    judged = saved(judged.drop("text").join(mean_log_ratios(judged.select("row", "text", "accepted")), "row"))
    spread = judged.where("accepted is not null").groupBy("accepted").agg(F.avg("mean"), F.stddev_pop("mean"))
    found = {r[0]: (r[1], r[2] + 1e-9) for r in spread.collect()}
    score = F.lit(0.0)
    if len(found) == 2:
        (yes, wide), (no, narrow) = found[True], found[False]
        score = F.col("mean") - round((yes * narrow + no * wide) / (wide + narrow), 12)
    judged = judged.withColumn("score", score)
    by_rule = F.when(F.col("accepted"), "allow").when(F.col("rule").isNotNull(), "block")
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= 0, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all stored pages under the standing rules."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
