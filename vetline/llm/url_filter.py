"""Allow or block pages by their address: listed rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path. Everything runs
as Spark SQL functions and Spark's own model classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 12
SIZES = (3, 4, 5)

#: Labelled addresses, made up for this list: what a crawl for training text should and shouldn't visit.
BLOCKED = """
https://online-casino.example/slots/free-spins https://www.casino-royal.example/play/roulette
http://best-casino-bonus.example/win/jackpot https://m.lucky-casino.example/register
https://winbig.example/casino/blackjack https://casino-win-today.example/en/77
https://sports-bets.example/odds/live https://www.free-bets-now.example/promo/2210
http://bets24.example/en/9120 https://betting-tips.example/football/bets
https://m.poker-bets.example/tables/31 https://free-bet-codes.example/de/451
https://cheap-pills-online.example/buy/now https://www.discount-pills.example/order/881
http://pills-without-prescription.example/en/5 https://diet-pills.example/cheap/trial
https://cheap-meds.example/pills/blue https://m.pharmacy-pills.example/fr/2093
https://xxx-videos.example/watch/1180 https://www.adult-cams.example/live/free
http://hot-singles.example/chat/xxx https://porn-tube.example/category/new
https://payday-loans.example/apply/fast https://www.quick-loan-cash.example/approved
http://free-crack-keygen.example/download/exe https://warez-full.example/crack/serial
https://replica-watches.example/cheap/sale https://seo-backlinks.example/buy/cheap
https://get-rich-fast.example/crypto/double https://free-gift-cards.example/claim/win
""".split()
ALLOWED = """
https://www.daily-news.example/en/2301 https://blog.gardening.example/posts/tomato-soil
http://library.university.example/catalog/812 https://docs.software.example/manual/install.html
https://m.cityhall.example/services/permits https://recipes.kitchen.example/soup/lentil
https://www.history-museum.example/de/exhibits/9 https://research.institute.example/papers/4410
http://forum.cycling.example/thread/3021 https://weather.station.example/fr/forecast
https://www.school-district.example/calendar https://blog.travel-notes.example/es/1204
https://science.magazine.example/articles/77 https://www.train-times.example/timetable
http://m.local-paper.example/en/9134/ https://open.courseware.example/math/algebra
https://www.bird-watching.example/guides/owls https://help.photo-editor.example/faq.html
https://www.health-service.example/advice/sleep http://archive.letters.example/1890/may
https://blog.woodwork.example/joints/dovetail https://www.river-trust.example/fr/2785
https://code.tutorial.example/python/lists https://www.theatre-review.example/en/445
http://parish.records.example/births/1821 https://m.language-course.example/de/2217
https://www.star-atlas.example/charts/7 https://blog.home-baking.example/bread/5928
https://www.law-reports.example/cases/376 https://notes.geology.example/rocks/basalt.html
""".split()


def seed_labels(spark: SparkSession) -> DataFrame:
    """The small labelled table ``(url, blocked)`` that the library brings along."""
    return spark.createDataFrame([(u, True) for u in BLOCKED] + [(u, False) for u in ALLOWED], "url string, blocked boolean")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""

    def cut(text: Column, mark: str, n: int) -> Column:
        last = F.length(text) - n + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*(cut(F.concat(F.lit("^"), t, F.lit("$")), mark, n) for t, mark in ((host, "h"), (path, "p")) for n in SIZES))


def learn_urls(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked") -> PipelineModel | None:
    """Fit the model to labelled addresses. Rows without a label are left out; no rows give no model."""
    rows = labelled.where(F.col(blocked_col).isNotNull())
    rows = rows.select(_ngrams(host_of(F.col(url_col)), path_of(F.col(url_col))).alias("_ngrams"), F.col(blocked_col).cast("double").alias("_label"))
    if rows.isEmpty():
        return None
    counts = HashingTF(inputCol="_ngrams", outputCol="_counts", numFeatures=SLOTS, binary=True)
    fit = LogisticRegression(featuresCol="_counts", labelCol="_label", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class", regParam=0.05, maxIter=50)
    return Pipeline(stages=[counts, fit]).fit(rows)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``(length, rule, verdict)``; null if none does.

    A rule is ``host/path`` with a verdict. It fits its host and all subdomains, if the path begins
    with the rule's.
    """
    found = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*found, F.lit(None), F.lit(None)) if found else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def judge_urls(
    pages: DataFrame, model: PipelineModel | None, rules: Sequence[tuple[str, str]] = (), url_col: str = "url", limit: float = 0.7
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``chance``, the model's chance that a page is unwanted.

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule, else the model's: block
    if the chance reaches ``limit``. A null address or one without ``://`` has an empty host and path
    and is judged like any other. Without a model the chance is 0. A column of ``pages`` with a new
    one's name is replaced.
    """
    url = F.col(url_col)
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "chance")]
    rows = pages.select(F.struct("*").alias("_row"), host_of(url).alias("_host"), path_of(url).alias("_path"))
    rows = rows.withColumns({"_rule": matching_rule(F.col("_host"), F.col("_path"), rules), "_ngrams": _ngrams(F.col("_host"), F.col("_path"))})
    chance = F.lit(0.0) if model is None else vector_to_array("_chance")[1]
    rows = rows if model is None else model.transform(rows)
    return rows.select(
        *(F.col("_row")[c].alias(c) for c in names),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(chance >= limit, "block").otherwise("allow")).alias("verdict"),
        chance.alias("chance"),
    )
