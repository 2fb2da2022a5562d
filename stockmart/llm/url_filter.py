"""URL filter: site rules first, then a character language-model ratio.

URLs that a rule accepts or rejects train two variable-order Markov models over
characters. A URL without a rule is judged by how much likelier, per character,
the accepted model finds it; the limit is calibrated on rule-judged URLs that the
models have not seen. Everything is a built-in expression: both models become one
array of log ratios, so judging a URL takes no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import fold, read_table

#: (verdict, host and path prefix); a rule also covers subdomains, and the longest that fits wins.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Characters that the models tell apart, as codes from 1; all others share the last code, 0 stands before the start.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-"
RADIX = 32
#: Characters in the longest n-gram: the model looks at up to three characters before each one.
ORDER = 4
#: Share of unseen accepted URLs that the calibrated limit accepts.
ACCEPTED_SHARE = 0.98
CALIBRATION_FOLDS = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path); both are empty if the URL is null or has no ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, prefix = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + prefix)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(url: Column) -> Column:
    """Each character of the URL after its scheme with up to three before it, as a number in base RADIX; digits count alike."""
    text = F.regexp_replace(F.regexp_replace(F.lower(url), r"^[^:/]*://", ""), r"[0-9]", "0")
    plain = F.regexp_replace(text, r"[^a-z0./-]", "_")
    mapped = F.translate(plain, SYMBOLS + "_", "".join(chr(65 + i) for i in range(len(SYMBOLS) + 1)))
    codes = F.transform(F.filter(F.split(mapped, ""), lambda c: c != ""), lambda c: F.ascii(c) - 64)

    # The code itself and those one to three places before it, side by side.
    shifted = F.arrays_zip(*(F.concat(F.array_repeat(F.lit(0), k), codes) for k in range(ORDER)))
    return F.transform(F.slice(shifted, 1, F.size(codes)), lambda z: sum((z[str(k)] * RADIX**k for k in range(ORDER)), F.lit(0)).cast("int"))


def _counts(urls: DataFrame) -> DataFrame:
    """(gram, allow, block): uses of each n-gram in URLs of either verdict."""
    each = urls.select("verdict", F.explode("grams").alias("gram"))
    return each.groupBy("gram").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")))


def _probabilities(counts: DataFrame) -> DataFrame:
    """(gram, allow, block): probability of each n-gram's last character after the others, for every possible n-gram.

    Witten-Bell smoothing: the more different characters follow a context, the more
    the estimate leans on the context that is one character shorter.
    """
    spark = counts.sparkSession
    known = spark.createDataFrame([(0, 1.0 / RADIX, 1.0 / RADIX)], "shorter int, allow_less double, block_less double")
    for n in range(1, ORDER + 1):
        seen = counts.groupBy((F.col("gram") % RADIX**n).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        contexts = seen.groupBy(F.floor(F.col("gram") / RADIX).cast("int").alias("context")).agg(
            *(f(v).alias(f"{v}_{name}") for v in ("allow", "block") for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0))))
        )
        grams = spark.range(RADIX**n).select(F.col("id").cast("int").alias("gram"))
        table = (
            grams.join(seen, "gram", "left")
            .withColumn("context", F.floor(F.col("gram") / RADIX).cast("int"))
            .withColumn("shorter", (F.col("gram") % RADIX ** (n - 1)).cast("int"))
            .join(contexts, "context", "left")
            .join(known, "shorter")
            .na.fill(0)
        )
        smooth = {
            v: F.when(F.col(f"{v}_all") > 0, (F.col(v) + F.col(f"{v}_kinds") * F.col(f"{v}_less")) / (F.col(f"{v}_all") + F.col(f"{v}_kinds"))).otherwise(F.col(f"{v}_less"))
            for v in ("allow", "block")
        }
        known = table.select(F.col("gram").alias("shorter"), *(p.alias(f"{v}_less") for v, p in smooth.items()))
    return known.toDF("gram", "allow", "block")


def ratio_table(counts: DataFrame) -> DataFrame:
    """One row with one array: for every n-gram, the log of its probability in accepted over that in rejected URLs."""
    delta = F.log(F.col("allow") / F.col("block")).cast("float")
    return _probabilities(counts).agg(F.transform(F.sort_array(F.collect_list(F.struct("gram", delta.alias("delta")))), lambda s: s["delta"]))


def log_ratio(urls: DataFrame, table: DataFrame) -> DataFrame:
    """``urls`` (with ``grams``) and ``log_ratio``, the mean of the table's values over the URL's characters; 0 if it has none."""
    total = F.aggregate("grams", F.lit(0.0), lambda s, gram: s + F.get(F.col("_table"), gram))
    mean = total / F.greatest(F.size("grams"), F.lit(1))
    return urls.withColumn("_table", table.scalar()).withColumn("log_ratio", mean).drop("_table")


def judge(pages: DataFrame, rules: list[tuple[str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, log_ratio and verdict ("allow" or "block").

    Columns of those names are replaced. URLs that are null or lack ``://`` have an empty
    host and path and fit no rule; a null or empty URL has log_ratio 0. Without
    rule-judged URLs of both kinds, the models know nothing and URLs without a rule are allowed.
    """
    host, path = split_url(F.col(url))
    rule, says = rule_of(F.col("host"), F.col("path"), rules)
    grams = _grams(F.coalesce(F.col(url), F.lit("")))
    read = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": says, "grams": grams})
    taught = read.where(F.col("verdict").isNotNull())
    unseen = fold(F.col(url), CALIBRATION_FOLDS) == 0
    counts = _counts(taught.where(~unseen).select("verdict", "grams")).checkpoint()
    kinds = counts.agg(F.sum("allow"), F.sum("block")).first()
    if not all(kinds):
        return read.withColumn("log_ratio", F.lit(0.0)).withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).drop("grams")
    table = ratio_table(counts).checkpoint()
    sample = log_ratio(taught.where(unseen & (F.col("verdict") == "allow")).select("grams"), table)
    limit = sample.agg(F.percentile_approx("log_ratio", 1 - ACCEPTED_SHARE, 10_000)).first()[0]
    own = F.when(F.col("log_ratio") >= min(limit or 0.0, 0.0), "allow").otherwise("block")
    return log_ratio(read, table).withColumn("verdict", F.coalesce("verdict", own)).drop("grams")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that fits, and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")
