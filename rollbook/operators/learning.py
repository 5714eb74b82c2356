"""Train MLlib models on the registry and evaluate them on held-out rows.

Features are hashed into fixed-size vectors, so model size does not grow with the data and
inference needs no shuffle.
"""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import fields
from rollbook.functions.expressions import string_array
from rollbook.functions.text import strip_accents
from rollbook.operators.headers import Aliases, with_resolved_names
from rollbook.operators.snapshots import (
    select_dated_rows,
    get_latest_per_year,
    distinct_years,
    yearly_window,
)
from rollbook.schema import NULL_TOKENS, SOURCE_COLUMNS
from rollbook.workspace import checkpoint, checkpoint_with_metric

# Number of hash buckets for a column's feature counts, and the weight that the largest count is scaled to.
_FEATURE_BUCKETS = 2**14
_FEATURE_WEIGHT = 8


def _classify(examples: DataFrame, label_col: str) -> DataFrame:
    """Fit a naive Bayes model that predicts ``label_col`` from ``features``, holding out ``is_test`` rows.

    Adds ``predicted`` and ``confidence`` to all rows. They are null and 0 if there is no training data.
    """
    is_training = ~F.col("is_test") & F.isnotnull(label_col)
    examples, n_training = checkpoint_with_metric(examples, F.count_if(is_training))
    if not n_training:
        return examples.selectExpr(
            "*", "CAST(NULL AS string) AS predicted", "0D AS confidence"
        )
    stages = [
        StringIndexer(
            inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(smoothing=0.3),
    ]
    indexer, model = Pipeline(stages=stages).fit(examples.filter(is_training)).stages
    return model.transform(examples).select(
        *examples.columns,
        F.get(string_array(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the number of labelled test rows and the accuracy on them."""
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col))
    return predictions.filter(F.col("is_test") & F.isnotnull(label_col)).agg(
        F.count("*").alias("n_test"), F.avg(is_correct.cast("double")).alias("accuracy")
    )


def predict_sectors_from_names(
    establishments: DataFrame, first_test_year: int = 2022
) -> DataFrame:
    """Predict each business's sector from the tokens of the name under which it was first listed."""
    first_listing = F.max(
        F.struct((-F.col("year")).alias("earliness"), "extraction_ts", "name", "sector")
    )
    examples = (
        select_dated_rows(
            establishments, "extraction_ts", "name", "sector", required=["name"]
        )
        .groupBy("id")
        .agg(first_listing.alias("first"))
        .select(
            "id",
            "first.sector",
            (-F.col("first.earliness") >= first_test_year).alias("is_test"),
            F.regexp_extract_all(
                strip_accents("first.name"), F.lit(r"\p{L}+"), 0
            ).alias("tokens"),
        )
    )
    hasher = HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**15)
    return _classify(hasher.transform(examples), "sector").selectExpr(
        "id", "sector", "is_test", "predicted AS predicted_sector"
    )


def _extract_cell_features(cell: Column) -> Column:
    """Extract a cell's features: value, letter and digit pattern, first character and length, first and last word.

    Each feature is hashed together with its name, and is null if it does not apply.
    """
    shape = F.regexp_replace(
        F.translate(cell, "012345678", "9" * 9), r"[^\x00-\x40]+", "a"
    )
    is_multiword = cell.contains(" ")
    return F.array(
        F.hash(F.lit("value"), cell),
        F.hash(F.lit("shape"), shape, cell == F.upper(cell)),
        F.hash(F.lit("start"), F.substring(cell, 1, 1), F.length(cell)),
        F.when(
            is_multiword, F.hash(F.lit("first word"), F.substring_index(cell, " ", 1))
        ),
        F.when(
            is_multiword, F.hash(F.lit("last word"), F.substring_index(cell, " ", -1))
        ),
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector. A JSON round trip is the only way to do so without leaving the JVM."""
    vector_fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(
        *(value.alias(name) for name, value in vector_fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def predict_columns_from_content(
    files: DataFrame,
    rows: DataFrame,
    aliases: Aliases,
    test_from: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the source column at each header position from its cell values alone.

    Cell features are counted into a fixed-size hashed vector, which bounds the number of features
    per column regardless of row count.
    """
    column_keys = ["file_id", "col_pos"]
    bucket_counts = (
        rows.select("file_id", F.posexplode("cells").alias("col_pos", "cell"))
        .filter(~F.col("cell").isin(*NULL_TOKENS))
        .select(
            *column_keys,
            F.explode(_extract_cell_features(F.col("cell"))).alias("trait"),
        )
        .filter("trait IS NOT NULL")
        .groupBy(*column_keys, F.pmod("trait", _FEATURE_BUCKETS).alias("bucket"))
        .count()
    )
    weights = F.transform(
        "buckets.count", lambda count: _FEATURE_WEIGHT * count / F.col("most")
    )
    column_features = (
        bucket_counts.groupBy(column_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets"),
            F.max("count").alias("most"),
        )
        .select(
            *column_keys,
            _sparse_vector(_FEATURE_BUCKETS, F.col("buckets.bucket"), weights).alias(
                "features"
            ),
        )
    )
    headers = (
        with_resolved_names(files, aliases)
        .select("file_id", "staged_at", F.posexplode("names").alias("col_pos", "name"))
        .select(
            *column_keys,
            F.when(F.col("name").isin(*SOURCE_COLUMNS), F.col("name")).alias(
                "known_name"
            ),
            (F.col("staged_at") >= test_from).alias("is_test"),
        )
    )
    examples = column_features.join(headers, column_keys)
    return _classify(examples, "known_name").selectExpr(
        *column_keys,
        "known_name",
        "is_test",
        "predicted AS predicted_name",
        "confidence",
    )


def predict_closure_risk(
    establishments: DataFrame, first_test_year: int = 2021
) -> DataFrame:
    """Predict from each yearly record the probability that the business is never listed again.

    All features are categorical, so the logistic regression is fitted on distinct combinations weighted
    by count, and its iterations do not rescan the business records.
    """
    age_months = fields.age_months(fields.year(), fields.registered())
    features = {
        "sector": fields.sector(),
        "size_band": F.length(F.bin(fields.size())),
        "age_band": F.width_bucket(age_months, F.lit(0), F.lit(60), 5),
        "is_company": F.isnotnull("raz_social"),
        "has_phone": fields.phone().isNotNull(),
        "has_mail": F.col("correoelec").contains("@"),
        "has_site": F.isnotnull("www"),
    }
    feature_tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
    is_last = F.lead("year").over(yearly_window()).isNull()
    is_outcome_known = F.col("year") < F.array_max(distinct_years(establishments))
    examples = checkpoint(
        get_latest_per_year(establishments, feature_tokens.alias("traits"))
        .withColumns({"is_last": is_last, "is_test": F.col("year") >= first_test_year})
        .withColumn("closed", F.when(is_outcome_known, F.col("is_last")))
    )
    training, n_training = checkpoint_with_metric(
        examples.filter("NOT is_test AND closed IS NOT NULL")
        .groupBy("traits", F.col("closed").cast("double").alias("label"))
        .count()
    )
    output_columns = ["id", "year", "closed", "is_test"]
    if not n_training:
        return examples.select(*output_columns, F.lit(0.5).alias("risk"))
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.01, tol=1e-4
        ),
    ]
    vectorizer, model = Pipeline(stages=stages).fit(training).stages
    # Score with a column expression: the fitted model references the session, which cannot be serialized to tasks.
    weights = F.map_from_arrays(
        string_array(vectorizer.vocabulary), F.lit(model.coefficients.toArray())
    )
    log_odds = F.aggregate(
        "traits",
        F.lit(model.intercept),
        lambda acc, token: acc
        + F.coalesce(F.try_element_at(weights, token), F.lit(0.0)),
    )
    return examples.select(*output_columns, (1 / (1 + F.exp(-log_odds))).alias("risk"))


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled test rows and the ROC AUC of ``risk`` (0.5 is chance, 1 perfect)."""
    weighted_scores, n_test = checkpoint_with_metric(
        predictions.filter("is_test AND closed IS NOT NULL")
        .groupBy("risk", F.col("closed").cast("double").alias("label"))
        .count(),
        F.sum("count"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count"
    )
    auc = evaluator.evaluate(weighted_scores) if n_test else None
    return predictions.sparkSession.range(0, 1, 1, 1).select(
        F.lit(n_test).cast("bigint").alias("n_test"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
