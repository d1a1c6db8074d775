"""Attrition jobs over the raw ``employees`` HR extract.

Reports use the rows whose attrition is Yes or No.  The classifier input is
the feature table of :func:`encode_employees`: constant columns dropped,
numeric nulls filled with the labelled rows' means, department trimmed and
case-folded, every text column encoded as drop-first dummies over its known
levels.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators import aggregates as agg
from bizlens.operators import metrics, models, profiling
from bizlens.operators.features import balanced_weights as add_balanced_weights
from bizlens.operators.features import dummy_columns, dummy_names, scaling_stats, seeded_split, standardize
from bizlens.operators.cleaning import column_means
from bizlens.operators.forests import fit_forest
from bizlens.plans.registry import input_fingerprint, kept_forest, kept_model, kept_values
from bizlens.plans.workspace import ensure_checkpoint_dir, new_run_dir
from bizlens.sources.tables import read_table, table_path

#: Settings of the risk model; kept models are found by them.
LOGISTIC = {"c": 1.0, "max_iter": 1000}
CONSTANT_COLUMNS = ["employee_count", "over18", "standard_hours"]
NUMERIC = [
    "age", "distance_from_home", "education", "environment_satisfaction", "job_level", "job_satisfaction",
    "monthly_income", "num_companies_worked", "stock_option_level", "total_working_years", "work_life_balance",
    "years_at_company", "years_in_current_role", "years_since_last_promotion", "years_with_curr_manager",
]
# Known levels of each text column of the HR extract.
LEVELS = {
    "business_travel": ["Non-Travel", "Travel_Frequently", "Travel_Rarely"],
    "department": ["Human Resources", "Research & Development", "Sales"],
    "education_field": ["Human Resources", "Life Sciences", "Marketing", "Medical", "Other", "Technical Degree"],
    "gender": ["Female", "Male"],
    "job_role": [
        "Healthcare Representative", "Human Resources", "Laboratory Technician", "Manager",
        "Manufacturing Director", "Research Director", "Research Scientist", "Sales Executive",
        "Sales Representative",
    ],
    "marital_status": ["Divorced", "Married", "Single"],
    "over_time": ["No", "Yes"],
}
DUMMIES = [name for c, lv in LEVELS.items() for name in dummy_names(c, lv)]
FEATURES = NUMERIC + DUMMIES


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def canonical_department(c: Column | str = "department") -> Column:
    """Department trimmed and matched case-insensitively to its known spelling."""
    col = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.trim(col))
    out = None
    for name in LEVELS["department"]:
        out = (F.when(key == name.lower(), F.lit(name)) if out is None else out.when(key == name.lower(), F.lit(name)))
    return out


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose attrition is Yes or No, with department in canonical form."""
    return (
        employees(spark, tables_dir)
        .filter(F.col("attrition").isin("Yes", "No"))
        .withColumn("department", canonical_department())
    )


def encode_employees(rows: DataFrame, means: dict) -> DataFrame:
    """Numeric columns as double with nulls filled from ``means``; text as dummies."""
    rows = rows.withColumn("department", canonical_department())
    dummies = {}
    for c, lv in LEVELS.items():
        dummies.update(dummy_columns(c, lv))
    filled = rows.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in NUMERIC}
    )
    label = F.when(F.col("attrition") == "Yes", 1).when(F.col("attrition") == "No", 0).cast("int")
    return filled.withColumns(dummies).select("employee_number", label.alias("label"), *FEATURES)


def feature_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    rows = labelled(spark, tables_dir)
    means = column_means(rows, NUMERIC)
    return encode_employees(rows, means), means


def attrition_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled feature table to shared storage and return it."""
    feats, _ = feature_table(spark, tables_dir)
    out = new_run_dir(spark, "attrition_features")
    feats.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def attrition_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers and stayers per department, zero cells kept."""
    return agg.crosstab(labelled(spark, tables_dir), "department", "attrition", ["No", "Yes"], ["no_count", "yes_count"])


def _by_dimension(rows: DataFrame, *dimensions: str) -> DataFrame:
    """``rows`` once overall and once under their member of each dimension, nulls left out."""
    tags = [F.struct(F.lit("overall").alias("dimension"), F.lit("all").alias("member"))]
    tags += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member")) for d in dimensions]
    return rows.withColumn("_t", F.explode(F.array(*tags))).select("_t.dimension", "_t.member", "*").drop("_t").where("member IS NOT NULL")


def attrition_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition rate overall and per department, job role and work-life rating, in one pass."""
    tagged = _by_dimension(labelled(spark, tables_dir).select("department", "job_role", "work_life_balance", "attrition"), "department", "job_role", "work_life_balance")
    return tagged.groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("attrition") == "Yes").alias("leavers")
    ).withColumn("attrition_pct", 100.0 * F.col("leavers") / F.col("employees"))


def tenure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of employees who stay longer than each year, overall and per department and job role.

    Those still employed count as at risk up to their present year and never as
    leavers (the product-limit estimate).
    """
    rows = labelled(spark, tables_dir).select("department", "job_role", "attrition", F.col("years_at_company").alias("year"))
    # From here on one row for each member and year of service.
    years = _by_dimension(rows.where("year IS NOT NULL"), "department", "job_role").groupBy("dimension", "member", "year").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("attrition") == "Yes").alias("leavers")
    )
    member = Window.partitionBy("dimension", "member")
    at_risk = F.sum("employees").over(member.orderBy(F.desc("year")))
    stayed = F.product(1 - F.col("leavers") / F.col("at_risk")).over(member.orderBy("year"))
    return years.withColumn("at_risk", at_risk).select("dimension", "member", "year", "at_risk", "leavers", stayed.alias("survival"))


def income_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.box_stats(labelled(spark, tables_dir), "attrition", "monthly_income")


def income_tenure_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of monthly income and years at the company for leavers and stayers."""
    rows = labelled(spark, tables_dir)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in ["monthly_income", "years_at_company"]]
    )
    long = rows.select("attrition", F.explode(pairs).alias("p")).select("attrition", "p.column_name", "p.value")
    return profiling.numeric_summary(long, ["attrition", "column_name"])


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir).select("employee_number", "attrition")
    return add_balanced_weights(rows, "attrition")


def attrition_stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    rows = labelled(spark, tables_dir).select(
        "employee_number", F.when(F.col("attrition") == "Yes", 1).otherwise(0).cast("int").alias("label")
    ).persist()
    return seeded_split(rows, "employee_number", test_fraction, seed, stratify="label")


# ---------------------------------------------------------------------------
# Rule-based scores
# ---------------------------------------------------------------------------


def _rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime rule and the five-warning-sign score beside the actual label."""
    rows = labelled(spark, tables_dir)
    signs = [
        F.col("over_time") == "Yes",
        F.col("business_travel") == "Travel_Frequently",
        F.col("marital_status") == "Single",
        F.col("job_level") == 1,
        F.col("work_life_balance") == 1,
    ]
    score = sum(F.coalesce(s, F.lit(False)).cast("int") for s in signs)
    return rows.select(
        F.when(F.col("attrition") == "Yes", 1).otherwise(0).alias("actual"),
        F.when(F.col("over_time") == "Yes", 1).otherwise(0).alias("predicted"),
        score.alias("score"),
    )


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(spark, _rule_predictions(spark, tables_dir), "actual", "predicted")


def rule_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_rule_predictions(spark, tables_dir), "actual", "predicted")


def rule_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(spark, _rule_predictions(spark, tables_dir), "actual", "score")


def rule_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_rule_predictions(spark, tables_dir), "actual", "score")


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------


def prepared_split(spark: SparkSession, tables_dir: str, seed: int = 42):
    """Feature table, stratified split and standardization fitted on training rows."""
    feats, means = feature_table(spark, tables_dir)
    feats = feats.persist()
    data = seeded_split(feats, "employee_number", 0.2, seed, stratify="label")
    train = data.filter(F.col("split") == "train")
    stats = scaling_stats(train, FEATURES)
    scaled = standardize(data, FEATURES, stats=stats).persist()
    return scaled, means, stats


def fit_logistic(train: DataFrame):
    weighted = add_balanced_weights(train, "label")
    return models.fit_logistic(weighted, FEATURES, "label", weight="weight", **LOGISTIC)


def input_key(spark: SparkSession, tables_dir: str) -> str:
    return input_fingerprint(spark, [table_path(tables_dir, "employees")], FEATURES, LOGISTIC)


def risk_model(spark: SparkSession, tables_dir: str):
    """The kept logistic model with the means and scaling its input needs; fitted first if none is kept."""
    key = input_key(spark, tables_dir)
    prepared = cache(lambda: prepared_split(spark, tables_dir))
    preparation = kept_values(spark, "attrition_preparation", key, lambda: dict(zip(("means", "scaling"), prepared()[1:], strict=True)))
    fit = lambda: fit_logistic(prepared()[0].filter(F.col("split") == "train"))
    return kept_model(spark, "attrition_logistic", key, LogisticRegressionModel, fit), preparation


def attrition_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and ROC AUC of three classifiers on the test fifth.

    The fitted models are kept with the means and scaling, for scoring.
    """
    ensure_checkpoint_dir(spark)
    key = input_key(spark, tables_dir)
    data, means, stats = prepared_split(spark, tables_dir)
    kept_values(spark, "attrition_preparation", key, lambda: {"means": means, "scaling": stats})
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    weighted = add_balanced_weights(train, "label")
    chances = {}
    for name, fit in {
        "logistic": lambda: models.fit_logistic(weighted, FEATURES, "label", weight="weight", **LOGISTIC),
        "gradient_boosting": lambda: models.fit_boosted_classifier(train, FEATURES, "label"),
    }.items():
        model = fit()
        kept_model(spark, f"attrition_{name}", key, type(model), lambda model=model: model, refit=True)
        chances[name] = models.predict_probability(model, test, FEATURES, "_p1")
    per_split = math.ceil(math.sqrt(len(FEATURES)))
    grow = lambda: fit_forest(weighted, "employee_number", FEATURES, "label", weight="weight", per_split=per_split)
    chances["random_forest"] = kept_forest(spark, "attrition_random_forest", key, grow, refit=True).predict(test, "_p1")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_p1", metricName="areaUnderROC", numBins=0)
    rows = []
    for name, scored in chances.items():
        scored = scored.select("label", "_p1", (F.col("_p1") > 0.5).cast("int").alias("_pred")).persist()
        m = metrics.binary_metrics(scored, "label", "_pred").first()
        auc = evaluator.evaluate(scored)
        rows.append((name, m["tp"] + m["fp"] + m["fn"] + m["tn"], m["tp"] + m["fn"], m["precision"], m["recall"], m["f1"], float(auc)))
        scored.unpersist()
    schema = "model string, n_test bigint, test_positives bigint, precision double, recall double, f1 double, roc_auc double"
    return spark.createDataFrame(rows, schema)


def attrition_coefficient_importance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest standardized logistic coefficients, signs kept."""
    model, _ = risk_model(spark, tables_dir)
    return models.ranked_terms(spark, FEATURES, model.coefficients.toArray(), k, by_abs=True, value_name="coefficient")


def scored_employees(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, LogisticRegressionModel]:
    """Every employee's standardized features and probability of leaving, and the model that gave it."""
    model, preparation = risk_model(spark, tables_dir)
    everyone = encode_employees(employees(spark, tables_dir), preparation["means"])
    scaled = standardize(everyone, FEATURES, stats=preparation["scaling"])
    return models.predict_probability(model, scaled, FEATURES, "probability"), model


def attrition_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of leaving for every employee, labelled or not, from the logistic model."""
    scored, _ = scored_employees(spark, tables_dir)
    return scored.select("employee_number", "probability", (F.col("probability") > 0.5).alias("predicted"))


def retention_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees by their chance of leaving within their department, and what raises it most.

    ``top_factor`` is the feature that adds most to the model's score; it is null
    for an employee whose every feature speaks for staying.
    """
    scored, model = scored_employees(spark, tables_dir)
    weights = zip(FEATURES, model.coefficients.toArray(), strict=True)
    terms = [F.struct((F.col(f) * F.lit(-float(w))).alias("lowers"), F.lit(f).alias("factor")) for f, w in weights]
    top = scored.select("employee_number", "probability", F.array_min(F.array(*terms)).alias("top"))
    staying = employees(spark, tables_dir).where("attrition = 'No'")
    staying = staying.select("employee_number", F.coalesce(canonical_department(), "department").alias("department"))
    raises = F.col("top.lowers") < 0
    ranked = agg.rank_by_probability(staying.join(top, "employee_number"), "department", "probability", "employee_number", "risk_rank")
    return ranked.select(
        "employee_number",
        "department",
        "probability",
        "risk_rank",
        F.when(raises, F.col("top.factor")).alias("top_factor"),
        F.when(raises, -F.col("top.lowers")).alias("contribution"),
    )
