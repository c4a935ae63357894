"""Allowing or blocking pages by their URL alone.

Explicit rules come first.  Every other URL is judged by a logistic regression
on hashed character n-grams of its host and path, trained from a small table of
labelled URLs.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus

#: Host suffix, path prefix and verdict; of the rules that fit, the longest wins.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Words of URLs that a corpus does not want: gambling, pornography, medicines
#: by mail, stolen software, quick money, fakes, and machines that serve adverts.
UNWANTED = """
    bet bets betting casino casinos poker pokies slots roulette blackjack jackpot bingo lottery bookmaker wager
    sex sexy porn porno xxx nude nudes escort escorts hentai milf camgirls cams hookup erotic fetish singles
    viagra cialis levitra pills xanax tramadol valium steroids
    warez keygen crack cracked nulled torrents malware spyware
    payday loans getrich prizes winner giveaway replica rolex backlinks followers spam
    popunder adserver adtrack clicks banners
""".split()
#: Words of ordinary URLs, some with an unwanted one inside.
WANTED = """
    news weather library university garden history cooking music travel science health council museum school sports
    forum recipes books theatre engineering wiki journal heritage nature farming astronomy chemistry railway hospital
    parish festival cinema orchestra kitchen cycling hiking climate energy economy parliament court police budget
    essex sussex middlesex alphabet better diabetes betty tibet elizabeth sextant specialist socialist pillow
    caterpillar crackers cracker camera campus cambridge scams pokemon slotting singlet winners address advent adapter
    bannerman clickable loaning bingley porter portal pornic analysis classics assembly document therapist
    river harbour mountain village bridge castle island station market bakery pottery weaving painting drawing
    spanish french german italian grammar dictionary translation poetry novel letters archive records maps census
    computer network software database compiler python kernel hardware robot sensor signal physics algebra geometry
""".split()
#: Words that stand beside either kind.
BESIDE = "online free best my the new top live world city shop club web daily 24 365 home blog info net".split()
ENDINGS = "com net org info co.uk de fr es io eu biz tv".split()
PATHS = ["", "/", "/{w}", "/{w}/", "/en/{n}", "/{b}/{w}-{b}.html", "/index.php", "/{n}/{w}/{b}", "/a/{n}.html", "/{b}-{w}/{n}"]
HOSTS = ["{w}.{e}", "www.{w}.{e}", "{b}{w}.{e}", "www.{w}{b}.{e}", "{b}-{w}.{e}", "{w}{n}.{e}", "{w}.{b}.{e}", "www.{b}{w}{b}.{e}"]
#: URLs that each word appears in.
URLS_PER_WORD = 8

BUCKETS = 1 << 16


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``label`` (1: block).  Every word
    is put into URLs of different build; what is drawn never changes."""
    draw = random.Random(7)
    rows = []
    for label, words in ((1.0, UNWANTED), (0.0, WANTED)):
        for word in words:
            for host in draw.sample(HOSTS, URLS_PER_WORD):
                parts = {"w": word, "b": draw.choice(BESIDE), "e": draw.choice(ENDINGS), "n": draw.randrange(1, 1000)}
                rows.append((f"https://{host}{draw.choice(PATHS)}".format(**parts), label))
    # A trained model keeps its rows' session, which cannot go to the tasks once it has observed a write.
    return spark.newSession().createDataFrame(rows, "url string, label double")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def ngrams(host: Column, path: Column) -> Column:
    """Character 3-, 4- and 5-grams, those of the host apart from those of the path."""
    def grams(text: Column, n: int, mark: str) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
        return F.transform(found, lambda g: F.concat(F.lit(mark), g))
    return F.array_distinct(F.concat(*[grams(host, n, "h") for n in (3, 4, 5)],
                                     *[grams(path, n, "p") for n in (3, 4)]))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model to a small table of ``url`` and ``label`` (1: block)."""
    terms = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=BUCKETS, binary=True)
    model = LogisticRegression(featuresCol="__features", labelCol="label", probabilityCol="__p",
                               rawPredictionCol="__raw", predictionCol="__blocked",
                               regParam=1e-4, maxIter=50, standardization=False)  # n-grams of many URLs weigh more
    rows = labelled.select("label", ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("__grams"))
    return PipelineModel([terms, model.fit(terms.transform(rows))])


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for h, p, verdict in longest_first]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def filter_urls(pages: DataFrame, model: PipelineModel, url_col: str = "url",
                rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``allow`` or ``block``) to every row.

    A null, empty or malformed URL has an empty host and path, and the model
    judges those.  Repeated rows get the same verdict each; columns of these
    four names are replaced, others pass through.
    """
    taken = {"host", "path", "rule", "verdict"}
    keep = [c for c in pages.columns if c not in taken]
    url = F.col(url_col)
    parted = pages.select(*keep, host_of(url).alias("host"), path_of(url).alias("path"))
    judged = model.transform(parted.withColumn("__grams", ngrams(F.col("host"), F.col("path"))))
    found = rule_for(F.col("host"), F.col("path"), rules)
    guess = F.when(F.col("__blocked") == 1.0, "block").otherwise("allow")
    return (judged.withColumn("__rule", found)
            .select(*keep, "host", "path", F.col("__rule.rule").alias("rule"),
                    F.coalesce("__rule.verdict", guess).alias("verdict")))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = corpus(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, train(labelled_urls(spark))).drop("url")
