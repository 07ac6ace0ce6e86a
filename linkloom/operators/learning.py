"""Classifiers over sparse cells: naive Bayes on hashed tokens, trained in one pass with Spark ML.

Feature hashing limits the model size to the number of labels times a fixed number of features.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    percentile_approx,
    regexp_replace,
    split,
    unix_date,
    when,
)

from linkloom.catalog import RECORD_ID, Catalog, Field, FieldKind, Table
from linkloom.functions.cells import cell, cell_text, typed_cell
from linkloom.operators.records import explode_declared_cells
from linkloom.runtime.metadata import MAX_LABELS
from linkloom.runtime.scratch import stored

HASHED_FEATURES = 1 << 13
SMOOTHING = 0.01
QUARTILES = [0.25, 0.5, 0.75]


def classify(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Train a model to predict ``label_col`` from ``tokens``, and add ``prediction_col`` to ``scoring_df``."""
    labels = sorted(
        row[0] for row in MAX_LABELS.collect(train_df.select(label_col).distinct())
    )
    if not labels:
        return scoring_df.withColumn(prediction_col, lit(None).cast("string"))
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="_features", numFeatures=HASHED_FEATURES
    )
    indexed = train_df.withColumn(
        "_label", array_position(lit(labels), col(label_col)) - 1
    )
    estimator = NaiveBayes(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        smoothing=SMOOTHING,
    )
    model = estimator.fit(hashing_tf.transform(indexed))
    scored = model.transform(hashing_tf.transform(scoring_df))
    return scored.select(
        *scoring_df.columns,
        lit(labels)[col("_prediction").cast("int")].alias(prediction_col),
    )


def extract_text_features(text: Column) -> Column:
    """Extract tokens for type prediction: character pattern, length, punctuation and, if short, the text itself."""
    pattern = text
    for regex, placeholder in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&[^\p{Lu}]]+", "a"),
        (r"\d+", "9"),
    ):
        pattern = regexp_replace(pattern, regex, placeholder)
    distinct_chars = array_join(array_sort(array_distinct(split(pattern, ""))), "")
    length_bucket = floor(log2(length(text)) * 2).cast("string")
    features = {
        "marks": distinct_chars,
        "marks and length": concat(distinct_chars, length_bucket),
        "outline": when(length(pattern) <= 12, pattern).otherwise(distinct_chars),
        "word": when(text.rlike(r"\A(\p{L}{1,12}|\d{1,2})\z"), text).otherwise(
            distinct_chars
        ),
    }
    return array(
        *(concat(lit(f"{name}="), feature) for name, feature in features.items())
    )


def predict_field_types(
    snapshot: DataFrame, catalog: Catalog, is_held_out: Column
) -> DataFrame:
    """Learn declared types from display text alone, and predict them for the held-out records' cells."""
    examples = stored(
        explode_declared_cells(snapshot, catalog)
        .withColumn("text", typed_cell(col("cell"), FieldKind.TEXT))
        .where(col("text") != "")
        .select(
            "line_id",
            "field_name",
            col("field_type").alias("declared_type"),
            is_held_out.alias("is_held_out"),
            extract_text_features(col("text")).alias("tokens"),
        )
    )
    train_df = examples.where(~col("is_held_out"))
    holdout_df = examples.where("is_held_out")
    return classify(train_df, holdout_df, "declared_type", "predicted_type").drop(
        "is_held_out", "tokens"
    )


def _numeric_feature(field: Field) -> Column:
    """Return a numeric field's value or a date field's days since the epoch; null for other fields."""
    if field.kind.is_numeric:
        return typed_cell(cell(field.name), FieldKind.NUMBER)
    if field.kind is FieldKind.DATE:
        return unix_date(typed_cell(cell(field.name), FieldKind.DATE)).cast("double")
    return lit(None).cast("double")


def _categorical_feature(field: Field) -> Column:
    """Return the cell's declared choice or checkbox state, falling back to ``filled`` or ``blank``."""
    text = cell_text(cell(field.name))
    known_values = (
        ["true", "false"] if field.kind is FieldKind.FLAG else list(field.choices)
    )
    return (
        when(text.isin(known_values), text)
        .when(~text.isin("", "[]"), "filled")
        .otherwise("blank")
    )


def _build_record_tokens(
    fields: Sequence[Field], quartiles: Sequence[list[float] | None]
) -> Column:
    """Build one token per field: the quartile bucket of its numeric feature, if any, or else its category."""
    tokens = []
    for index, (field, bounds) in enumerate(zip(fields, quartiles, strict=True)):
        feature = col("categories")[index]
        if bounds:
            bucket = sum(
                (col("quantities")[index] >= bound).cast("int") for bound in bounds
            )
            feature = coalesce(bucket.cast("string"), feature)
        tokens.append(concat(lit(f"{field.name}="), feature))
    return array(*tokens)


def suggest_select_values(
    snapshot: DataFrame, table: Table, field_name: str, is_held_out: Column
) -> DataFrame:
    """Suggest a select field's value from a record's other cells.

    Trains on records that have a declared choice and are not held out. Returns one row for each
    remaining record, with its ``known`` choice, if any, and the ``predicted`` one.
    """
    choice = typed_cell(cell(field_name), FieldKind.TEXT)
    feature_fields = [field for field in table.fields if field.name != field_name]
    records = stored(
        snapshot.select(
            RECORD_ID,
            when(choice.isin(*table.field(field_name).choices), choice).alias("known"),
            is_held_out.alias("is_held_out"),
            array(*map(_numeric_feature, feature_fields)).alias("quantities"),
            array(*map(_categorical_feature, feature_fields)).alias("categories"),
        )
    )
    is_train = isnotnull("known") & ~col("is_held_out")
    quartiles = [
        percentile_approx(col("quantities")[index], QUARTILES)
        for index in range(len(feature_fields))
    ]
    examples = records.withColumn(
        "tokens",
        _build_record_tokens(
            feature_fields, records.where(is_train).agg(*quartiles).first()
        ),
    )
    suggestions = classify(
        examples.where(is_train), examples.where(~is_train), "known", "predicted"
    )
    return suggestions.select(RECORD_ID, "known", "predicted")
