"""Cluster participants by interests and grading behaviour, to plan tracks and invitations.

Each participant is represented by the TF-IDF of the title words of the talks they attended or
graded, with higher-graded talks weighted more. No stop words are removed: IDF down-weights common
words, and feature hashing maps all words into a fixed-length vector. PCA reduces that vector to
interest topics. Grading bias (``generosity``), the deviation of a participant's grades from the
global mean, is one more feature. K-means clusters the resulting vectors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.models.common import PRIOR_WEIGHT, report_metrics, title_words
from lectern.operators.joins import broadcast_if_small, materialize_lookup
from lectern.operators.ordered import first_rows
from lectern.operators.partitions import task_count_for
from lectern.reports import measures
from lectern.schema import GRADE_IN_RANGE
from lectern.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder,
    write_table,
)

DIMENSIONS = 256
KEYWORDS_PER_SEGMENT = 5

# An ungraded talk is weighted as if it had the midpoint grade.
_WEIGHT = "(coalesce(points / nullif(grades, 0), 5) + 1) / 6"
# Words are shuffled as one string per talk and exploded only in the task that aggregates them.
_EXPLODE_WORDS = "explode(split(words, ' ')) AS word"
# A grading bias gap of this size puts two users as far apart as having no interest in common.
_GRADE_SCALE = 5


def participant_segments(
    users: DataFrame,
    talks: DataFrame,
    attendance: DataFrame,
    ratings: DataFrame,
    segments: int = 12,
    seed: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Return ``login, segment, keywords, talks_attended, grades_given, avg_grade`` per participant.

    ``keywords`` are the segment's most distinctive title words. Participants who have neither
    attended nor graded an accepted talk form segment 0; other segments are numbered from 1. The
    model, its IDF weights and its silhouette score (-1 to 1, higher is better) are saved in a new
    ``folder``.
    """
    spark = users.sparkSession
    folder = folder or new_folder(spark, "segment_model")
    participants = users.filter("role = 'usr'").select("login")
    words = F.nullif(F.array_join(title_words(), " "), F.lit(""))
    talk_words = measures.accepted(talks).select("talk_id", words.alias("words"))
    interactions, global_stats = materialize_with_metrics(
        measures.experiences(attendance, ratings.filter(GRADE_IN_RANGE))
        .withColumnRenamed("user_id", "login")
        .join(talk_words, "talk_id")
        .join(participants, "login"),
        mean_grade="coalesce(try_divide(sum(points), sum(grades)), 0D)",
        words="coalesce(sum(array_size(split(words, ' '))), 0)",
    )
    interactions_by_user = interactions.repartition(
        task_count_for(spark, global_stats.pop("words")), "login"
    )
    deviation_sql = (
        f"coalesce(sum(points), 0) - {global_stats['mean_grade']}D * sum(grades)"
    )
    activity, activity_stats = materialize_with_metrics(
        interactions.groupBy("login").agg(
            F.expr("count_if(came) AS talks_attended"),
            F.expr("sum(grades) AS grades_given"),
            F.expr("try_divide(sum(points), sum(grades)) AS avg_grade"),
            F.expr(
                f"({deviation_sql}) / (sum(grades) + {PRIOR_WEIGHT}) / {_GRADE_SCALE} AS generosity"
            ),
        ),
        people="count(*)",
    )
    user_segments = activity.selectExpr("login", "1 AS segment", "'' AS keywords")
    silhouette = None
    if activity_stats["people"] > 1:
        term_freqs = interactions_by_user.selectExpr(
            "login", f"{_WEIGHT} AS uses", _EXPLODE_WORDS
        )
        idf = _compute_idf(term_freqs, activity_stats["people"], folder)
        profiles = _build_profiles(activity, term_freqs, idf, activity_stats["people"])
        assignments, silhouette = _cluster(profiles, segments, seed, folder)
        user_segments = assignments.join(
            _extract_keywords(assignments, interactions, idf), "segment", "left"
        )
    all_participants = participants.join(activity, "login", "left").join(
        user_segments, "login", "left"
    )
    result = all_participants.selectExpr(
        "login",
        "coalesce(segment, 0) AS segment",
        "coalesce(keywords, '') AS keywords",
        "coalesce(talks_attended, 0) AS talks_attended",
        "coalesce(grades_given, 0) AS grades_given",
        "avg_grade",
    )
    return report_metrics(
        result, {"silhouette": silhouette, **global_stats}, folder
    ).predictions


def _compute_idf(term_freqs: DataFrame, num_users: int, folder: str) -> DataFrame:
    """Save and return each word's IDF as ``word, rarity``, treating each user as a document."""
    users_by_word = term_freqs.select("login", "word").distinct().groupBy("word")
    idf = users_by_word.agg(F.expr(f"ln({num_users}D / count(*)) AS rarity"))
    return materialize_lookup(write_table(idf, f"{folder}/words"), "octet_length(word)")


def _with_tf_idf(term_freqs: DataFrame, idf: DataFrame) -> DataFrame:
    return term_freqs.join(idf, "word").withColumn("weight", F.expr("uses * rarity"))


def _build_profiles(
    activity: DataFrame, term_freqs: DataFrame, idf: DataFrame, num_users: int
) -> DataFrame:
    """Return ``login, generosity, words``, where ``words`` is the hashed TF-IDF vector.

    Signed feature hashing gives colliding words independent signs.
    """
    dimension = F.expr(f"int(pmod(xxhash64(word), {DIMENSIONS})) AS dimension")
    signed_weight = F.expr("sum(if(xxhash64(word) < 0, -weight, weight)) AS weight")
    hashed_by_user = (
        _with_tf_idf(term_freqs, idf)
        .groupBy("login", dimension)
        .agg(signed_weight)
        .groupBy("login")
    )
    sparse_weights = hashed_by_user.agg(
        F.expr("map_from_entries(collect_list((dimension, weight))) AS weights")
    )
    sparse_weights = broadcast_if_small(sparse_weights, 16 * DIMENSIONS * num_users)
    dense_sql = (
        f"transform(sequence(0, {DIMENSIONS - 1}), at -> coalesce(weights[at], 0D))"
    )
    word_vector = array_to_vector(F.expr(dense_sql)).alias("words")
    return materialize(
        activity.join(sparse_weights, "login", "left").select(
            "login", "generosity", word_vector
        )
    )


def _cluster(
    profiles: DataFrame, segments: int, seed: int, folder: str
) -> tuple[DataFrame, float | None]:
    """Fit and save the clustering pipeline, and return ``login, segment`` and the silhouette score.

    The score is ``None`` if fewer than two clusters are non-empty.
    """
    normalizer = Normalizer(inputCol="words", outputCol="direction")
    pca = PCA(k=min(segments, DIMENSIONS), inputCol="direction", outputCol="topics")
    stages = [normalizer, pca.fit(normalizer.transform(profiles))]
    stages.append(
        VectorAssembler(inputCols=["topics", "generosity"], outputCol="features")
    )
    features_df = materialize(
        PipelineModel(stages).transform(profiles).select("login", "features")
    )
    kmeans_model = KMeans(k=segments, seed=seed, maxIter=20, tol=0.01).fit(features_df)
    PipelineModel([*stages, kmeans_model]).save(f"{folder}/estimator")

    assignments = kmeans_model.transform(features_df)
    has_multiple_clusters = (
        sum(size > 0 for size in kmeans_model.summary.clusterSizes) > 1
    )
    silhouette = (
        ClusteringEvaluator().evaluate(assignments) if has_multiple_clusters else None
    )
    return assignments.selectExpr("login", "prediction + 1 AS segment"), silhouette


def _extract_keywords(
    assignments: DataFrame, interactions: DataFrame, idf: DataFrame
) -> DataFrame:
    """Return ``segment, keywords``: words whose TF-IDF is high in a segment and low elsewhere."""
    segment_words = interactions.join(assignments, "login").selectExpr(
        "*", _EXPLODE_WORDS
    )
    term_freqs = segment_words.groupBy("word", "segment").agg(
        F.expr(f"sum({_WEIGHT}) AS uses")
    )
    tf_idf = _with_tf_idf(term_freqs, idf).filter("weight > 0")
    keyword_score = F.expr("weight * weight / sum(weight) OVER (PARTITION BY word)")
    top_words = first_rows(
        tf_idf.withColumn("telling", keyword_score),
        ["segment"],
        [F.desc("telling"), "word"],
        KEYWORDS_PER_SEGMENT,
    )
    keywords_sql = (
        "array_join(sort_array(collect_list((pos, word))).word, ', ') AS keywords"
    )
    return materialize_lookup(
        top_words.groupBy("segment").agg(F.expr(keywords_sql)), "length(keywords)"
    )
