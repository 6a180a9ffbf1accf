"""Scoring jobs: loan delinquency model, payment anomaly scores, customer segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.functions.text import squeeze_upper
from ledgerloom.operators.relational import latest_rows
from ledgerloom.operators.staging import Staging
from ledgerloom.plans.payments import SUM_TYPE, completed_payments, latest_payment_rows
from ledgerloom.plans.portfolio import is_delinquent

NUMERIC_LOAN_FEATURES = ("log_amount", "paid_share", "interest_share", "log_remaining", "account_age_days",
                         "days_to_next_payment", "log_abs_balance", "balance_negative", "account_closed",
                         "missing_next_payment", "missing_officer")
CATEGORICAL_LOAN_FEATURES = ("customer_type", "risk_category", "currency_id")
# Strengths of the penalty to choose from; strong ones leave useless features out.
PENALTIES = (0.003, 0.01, 0.03)
FOLDS = 3


def _safe_log(col) -> F.Column:
    return F.log1p(F.abs(F.coalesce(col.cast("double"), F.lit(0.0))))


def loan_features(loans: DataFrame, bank_accounts: DataFrame, crm_customers: DataFrame,
                  branches: DataFrame, as_of="2025-03-31") -> DataFrame:
    """One row per loan with model features; past-due amounts are only used for the label."""
    d = F.lit(as_date(as_of))
    amount = F.col("loan_amount").cast("double")
    acc = bank_accounts.select(F.col("account_id").alias("_acc"), "opening_date", "closing_date",
                               "current_balance", "currency_id", "branch_id")
    latest = latest_rows(crm_customers.select("customer_id", "customer_type", "risk_category",
                                              "last_update"),
                         ["customer_id"], "last_update", keep_ties=False)
    people = latest.select(F.col("customer_id").alias("_cust"), "customer_type", "risk_category")
    br = branches.select(F.col("branch_id").alias("_branch"), F.col("status").alias("branch_status"))
    rows = (loans.join(acc, loans["account_id"] == acc["_acc"], "left")
            .join(people, loans["customer_id"] == people["_cust"], "left")
            .join(br, F.col("branch_id") == br["_branch"], "left"))
    safe_amount = F.when(amount > 0, amount)
    return rows.select(
        "loan_id",
        is_delinquent().cast("double").alias("label"),
        _safe_log(F.col("loan_amount")).alias("log_amount"),
        F.coalesce(F.col("principal_paid").cast("double") / safe_amount, F.lit(0.0)).alias("paid_share"),
        F.coalesce(F.col("interest_paid").cast("double") / safe_amount, F.lit(0.0)).alias("interest_share"),
        _safe_log(F.col("loan_amount") - F.coalesce(F.col("principal_paid"), F.lit(0)))
        .alias("log_remaining"),
        F.coalesce(F.datediff(d, F.col("opening_date")).cast("double"), F.lit(0.0))
        .alias("account_age_days"),
        F.coalesce(F.datediff(F.col("next_payment_date"), d).cast("double"), F.lit(0.0))
        .alias("days_to_next_payment"),
        _safe_log(F.col("current_balance")).alias("log_abs_balance"),
        (F.coalesce(F.col("current_balance"), F.lit(0)) < 0).cast("double").alias("balance_negative"),
        F.col("closing_date").isNotNull().cast("double").alias("account_closed"),
        F.col("next_payment_date").isNull().cast("double").alias("missing_next_payment"),
        F.col("loan_officer_id").isNull().cast("double").alias("missing_officer"),
        F.coalesce(F.upper(F.trim("customer_type")), F.lit("UNKNOWN")).alias("customer_type"),
        F.coalesce(F.upper(F.regexp_replace("risk_category", "[^A-Za-z]", "")), F.lit("UNKNOWN"))
        .alias("risk_category"),
        F.coalesce(F.col("currency_id").cast("string"), F.lit("UNKNOWN")).alias("currency_id"),
    )


def loan_delinquency_scores(features: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train a logistic model on loans with ``loan_id % m != 0``, score the others.

    The model is given every feature; how strongly it drops weak ones is chosen by
    cross-validation within the training loans.

    Training and scoring are distributed Spark ML stages; the model is a
    handful of coefficients, so it is the only thing held on the driver.
    """
    train = features.where(F.pmod("loan_id", F.lit(holdout_modulus)) != 0)
    held_out = features.where(F.pmod("loan_id", F.lit(holdout_modulus)) == 0)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_LOAN_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_LOAN_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_LOAN_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC_LOAN_FEATURES,
                                           *[f"{c}_vec" for c in CATEGORICAL_LOAN_FEATURES]],
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    prepare = Pipeline(stages=[*indexers, encoder, assembler, scaler]).fit(train)
    ready = Staging(features.sparkSession, "loan-features").keep(
        prepare.transform(train).select("loan_id", "label", "features"))
    fold = F.pmod(F.xxhash64("loan_id"), F.lit(FOLDS))

    def fit(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                  elasticNetParam=1.0, regParam=penalty).fit(rows)

    def quality(penalty: float) -> float:
        return sum(roc_auc(ready.where(fold == k).select("label", linear_score(fit(ready.where(fold != k), penalty)).alias("score")))
                   for k in range(FOLDS))

    best = fit(ready, max(PENALTIES, key=quality))
    return prepare.transform(held_out).select("loan_id", linear_score(best).alias("score"))


def linear_score(model: LogisticRegressionModel, features_col: str = "features") -> F.Column:
    """The model's probability of label 1, as an expression over its feature vector.

    An expression holds the coefficients alone, while the fitted model refers to the
    session that trained it and can't always be sent to executors.
    """
    weights = F.array(*(F.lit(float(w)) for w in model.coefficients.toArray()))
    terms = F.zip_with(vector_to_array(features_col), weights, lambda x, w: x * w)
    total = F.aggregate(terms, F.lit(float(model.intercept)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> float:
    """Area under the ROC curve of ``score`` against ``label`` (distributed evaluator)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(label_col).cast("double").alias(label_col),
                                            F.col(score_col).cast("double").alias(score_col)))


def payment_anomaly_scores(payments: DataFrame) -> DataFrame:
    """How unusual each payment is for its account and its payer, whatever its status.

    A payment counts with its newest row; those rows are written once and read for
    every statistic.  Robust to hot accounts: per-account and per-payer statistics are partial
    aggregates (one row per key), joined back to the payments.  The score is
    the larger absolute z-score of the log amount against the account's and
    the payer's history, plus one when the counterparty is new for the account.
    """
    paid = Staging(payments.sparkSession, "payment-anomalies").keep(latest_payment_rows(payments).select(
        "payment_id", "transaction_date", "customer_id", "account_id", "amount",
        squeeze_upper("counterparty_account").alias("counterparty"),
        F.log1p(F.abs(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)))).alias("_x")))

    def stats(key: str, prefix: str) -> DataFrame:
        return (paid.groupBy(F.col(key).alias(f"_{prefix}_key"))
                .agg(F.avg("_x").alias(f"_{prefix}_mean"),
                     F.stddev_samp("_x").alias(f"_{prefix}_sd"),
                     F.count(F.lit(1)).alias(f"{prefix}_payments")))

    pair = (paid.groupBy(F.col("account_id").alias("_pa"), F.col("counterparty").alias("_pc"))
            .agg(F.count(F.lit(1)).alias("_pair_n")))
    acc, cust = stats("account_id", "account"), stats("customer_id", "payer")
    rows = (paid.join(acc, paid["account_id"].eqNullSafe(acc["_account_key"]), "left")
            .join(cust, paid["customer_id"].eqNullSafe(cust["_payer_key"]), "left")
            .join(pair, paid["account_id"].eqNullSafe(pair["_pa"])
                  & paid["counterparty"].eqNullSafe(pair["_pc"]), "left"))

    def z(prefix: str) -> F.Column:
        sd = F.col(f"_{prefix}_sd")
        return F.when(sd > 0, (F.col("_x") - F.col(f"_{prefix}_mean")) / sd).otherwise(F.lit(0.0))

    new_cp = (F.col("counterparty").isNotNull() & (F.col("_pair_n") == 1)
              & (F.col("account_payments") > 1))
    return rows.select(
        "payment_id", "transaction_date", "customer_id", "account_id", "amount",
        z("account").alias("account_z"), z("payer").alias("payer_z"),
        new_cp.alias("new_counterparty"),
        (F.greatest(F.abs(z("account")), F.abs(z("payer")))
         + new_cp.cast("double")).alias("score"))


SEGMENTS = ("NO_ACCOUNTS", "BUSINESS_ACTIVE", "BUSINESS_QUIET", "AFFLUENT", "ACTIVE_RETAIL",
            "DORMANT_RETAIL")


def customer_segments(crm_customers: DataFrame, bank_accounts: DataFrame, payments: DataFrame,
                      as_of="2025-03-31", affluent_quantile: float = 0.9) -> DataFrame:
    """One segment per customer from profile, accounts, balances and recent payments.

    Rules, first match wins: no account -> NO_ACCOUNTS; business customers
    (SME, CORPORATE, NON_PROFIT) split by whether they paid in the last 90
    days; others are AFFLUENT when their open balance is in the top decile of
    customers with accounts (one approximate quantile, collected), ACTIVE_RETAIL
    when they paid in the last 90 days, else DORMANT_RETAIL.
    """
    d = F.lit(as_date(as_of))
    profile = latest_rows(crm_customers.select("customer_id", "customer_type", "last_update"),
                          ["customer_id"], "last_update", keep_ties=False)
    is_open = (F.col("opening_date") <= d) & (F.col("closing_date").isNull()
                                               | (F.col("closing_date") >= d))
    accounts = (bank_accounts.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("accounts"),
                     F.sum(F.when(is_open, F.col("current_balance"))).cast(SUM_TYPE)
                     .alias("open_balance")))
    recent = (completed_payments(payments)
              .where(F.col("transaction_date").between(F.date_sub(d, 89), d))
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("recent_payments"),
                   F.sum("amount").cast(SUM_TYPE).alias("recent_amount")))
    rows = (profile.join(accounts, "customer_id", "left").join(recent, "customer_id", "left")
            .select("customer_id", F.upper(F.trim("customer_type")).alias("_type"),
                    F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("open_balance", F.lit(0)).cast(SUM_TYPE).alias("open_balance"),
                    F.coalesce("recent_payments", F.lit(0)).cast("bigint").alias("recent_payments"),
                    F.coalesce("recent_amount", F.lit(0)).cast(SUM_TYPE).alias("recent_amount")))
    cut = (rows.where(F.col("accounts") > 0)
           .agg(F.percentile_approx(F.col("open_balance").cast("double"), affluent_quantile, 10_000))
           .first()[0])
    cut = float(cut) if cut is not None else float("inf")
    business = F.col("_type").isin("SME", "CORPORATE", "NON_PROFIT")
    active = F.col("recent_payments") > 0
    segment = (F.when(F.col("accounts") == 0, F.lit("NO_ACCOUNTS"))
               .when(business & active, F.lit("BUSINESS_ACTIVE"))
               .when(business, F.lit("BUSINESS_QUIET"))
               .when(F.col("open_balance").cast("double") >= F.lit(cut), F.lit("AFFLUENT"))
               .when(active, F.lit("ACTIVE_RETAIL"))
               .otherwise(F.lit("DORMANT_RETAIL")))
    return rows.select("customer_id", segment.alias("segment"), "accounts", "open_balance",
                       "recent_payments", "recent_amount")


__all__ = ["loan_features", "loan_delinquency_scores", "roc_auc", "payment_anomaly_scores",
           "customer_segments"]
