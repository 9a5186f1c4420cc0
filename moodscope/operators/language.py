"""How likely a text is English, learnt from posts whose language is known.

A naive Bayes classifier over the words of a text.  Words are hashed into a
fixed number of counters, so the model stays at a few megabytes however many
words the posts have, and training is one aggregation over all labelled posts.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_COUNTERS = 1 << 18


def is_english(lang: Column) -> Column:
    """Whether a language code means English, in any case and region; null where the language is unknown."""
    code = F.lower(F.trim(lang))
    return F.when(lang.isNotNull() & (lang != "und"), (code == "en") | code.startswith("en-"))


def with_words(posts: DataFrame, text: str = "text") -> DataFrame:
    """Adds the column ``features``: how often each word of the text occurs, letters of any script only."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}']+"), lambda w: w != "")
    hashed = HashingTF(inputCol="_words", outputCol="features", numFeatures=WORD_COUNTERS)
    return hashed.transform(posts.withColumn("_words", words)).drop("_words")


def with_english(posts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds the column ``english``, the probability that ``text`` is English.

    ``labelled`` has a ``text`` and a boolean ``is_english``.  A text without words gets the
    share of English among the labelled posts; so does every text if these are all
    English or all not, and 0.5 if there are none.
    """
    share = labelled.agg(F.avg(F.col("is_english").cast("double"))).first()[0]
    if share is None or share in (0.0, 1.0):
        return posts.withColumn("english", F.lit(0.5 if share is None else share))
    training = with_words(labelled).select("features", F.col("is_english").cast("double").alias("label"))
    scored = NaiveBayes().fit(training).transform(with_words(posts))
    return scored.select(*posts.columns, vector_to_array("probability")[1].alias("english"))
