"""Predict a title's main genre from its description with a multinomial naive Bayes model.

The model is stored as two tables and applied with joins, so it retains every genre and word in the training data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract_all,
    size,
    struct,
    substring,
    substring_index,
    trim,
    unhex,
)

from sparkmarts.operators.filters import keep_non_blank
from sparkmarts.operators.joins import lookup_join
from sparkmarts.operators.ordering import top_k_rows
from sparkmarts.workspace import Intermediates, materialize

SMOOTHING = 0.3

# Titles whose id ends in one of these suffixes are held out from training and used to evaluate the model.
HOLDOUT_ID_SUFFIXES = ("0", "5")

# Log-likelihood weights are summed as fixed-point integers, so the total does not depend on summation order.
_SCALE_FACTOR = 1_000_000


@dataclass(frozen=True)
class GenreModel:
    """A fitted naive Bayes genre classifier.

    Attributes:
        words: the occurrence ``count`` of each observed (``word``, ``genre``) pair.
        genres: per ``genre``, the log example count (``prior``) and the log probability of an ``unseen`` word.
        commonest: the genre with the most training examples, used as the fallback prediction.
    """

    words: DataFrame
    genres: DataFrame
    commonest: str

    @classmethod
    def fit(
        cls, train_df: DataFrame, intermediates: Intermediates
    ) -> "GenreModel | None":
        """Fit a model that predicts ``genre`` from ``description``, or return None if ``train_df`` is empty.

        The model's tables are only valid for the lifetime of ``intermediates``.
        """
        tokens = train_df.select("genre", _words().alias("words"))
        word_counts = intermediates.materialize(
            tokens.withColumn("word", explode("words")).groupBy("word", "genre").count()
        )
        vocab_size = max(word_counts.select("word").distinct().count(), 1)
        unseen_log_prob = log(
            SMOOTHING / (F.sum(size("words")) + SMOOTHING * vocab_size)
        ).alias("unseen")
        genres = intermediates.materialize(
            tokens.groupBy("genre").agg(log(count("*")).alias("prior"), unseen_log_prob)
        )
        most_frequent = top_k_rows(genres, [desc("prior"), "genre"], 1).first()
        return most_frequent and cls(word_counts, genres, most_frequent.genre)

    def predict(self, titles: DataFrame, intermediates: Intermediates) -> DataFrame:
        """Add ``predicted_genre``, the most likely genre among those that share a word with the description.

        Falls back to the most frequent genre if the description has no words in the vocabulary.
        """
        hashed = titles.withColumn("_text", unhex(md5("description")))
        tokens = (
            hashed.select("_text", "description")
            .distinct()
            .select("_text", explode(_words()).alias("word"))
        )
        weight = F.round(log1p(col("count") / SMOOTHING) * _SCALE_FACTOR).cast("bigint")
        weights = self.words.groupBy("word").agg(
            collect_list(struct("genre", weight.alias("weight"))).alias("in")
        )
        matched_tokens = lookup_join(
            intermediates.materialize(tokens),
            intermediates.materialize(weights),
            ["word"],
        )

        with_length = matched_tokens.withColumn(
            "length", count("*").over(Window.partitionBy("_text"))
        )
        weight_sums = (
            with_length.select("_text", "length", inline("in"))
            .groupBy("_text", "length", "genre")
            .sum("weight")
        )
        score = (
            col("prior")
            + col("length") * col("unseen")
            + col("sum(weight)") / _SCALE_FACTOR
        )
        candidates = weight_sums.join(self.genres, "genre").groupBy("_text")
        predictions = intermediates.materialize(
            candidates.agg(
                min_by("genre", struct(-score, "genre")).alias("predicted_genre")
            )
        )
        return (
            lookup_join(hashed, predictions, ["_text"], "left")
            .fillna({"predicted_genre": self.commonest})
            .drop("_text")
        )


def suggest_genres(titles: DataFrame) -> DataFrame:
    """Predict the main genre for unlabelled and holdout titles that have a description."""
    main_genre = nullif(trim(substring_index("listed_in", ",", 1)), lit(""))
    documents = keep_non_blank(titles, "description").select(
        "show_id", main_genre.alias("genre"), "description"
    )
    is_train = isnotnull("genre") & ~substring("show_id", -1, 1).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    train_df = documents.filter(is_train)
    inference_df = documents.filter(~is_train)
    with Intermediates(titles.sparkSession, "genre_model") as intermediates:
        model = GenreModel.fit(train_df, intermediates)
        predictions = (
            model.predict(inference_df, intermediates)
            if model
            else train_df.withColumn("predicted_genre", col("genre"))
        )
        return materialize(
            predictions.select("show_id", "genre", "predicted_genre"), "genres"
        )


def _words() -> Column:
    return regexp_extract_all(lower("description"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
