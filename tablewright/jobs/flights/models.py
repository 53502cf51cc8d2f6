"""Flight sampling and arrival delay models. Models are trained on January to September and tested on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, sqrt, when

from tablewright.functions.numbers import magnitude_bin
from tablewright.jobs.flights.inputs import FLIGHTS, is_late
from tablewright.operators.classifier import fit_odds_model
from tablewright.operators.regression import fit_least_squares
from tablewright.operators.sampling import stratified_sample
from tablewright.tables.warehouse import Warehouse

LAST_TRAINING_MONTH = 9


def stratified_flight_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write and return a weighted sample stratified by carrier: 1 in 20 flights, with a minimum of 50 per carrier."""
    sample = stratified_sample(
        FLIGHTS.read(spark, data_dir),
        "uniquecarrier",
        one_in=20,
        at_least=50,
        seed=seed,
    )
    return Warehouse.for_job(spark, "sample").append("flight_sample", sample).read()


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late arrival for each flight in the test set, using only schedule features."""
    schedule_columns = [
        "monthi",
        "dayofweek",
        "crsdeptime",
        "uniquecarrier",
        "origin",
        "dest",
        "distance",
    ]
    arrived_flights = FLIGHTS.read(spark, data_dir).filter("arrdelay IS NOT NULL")
    flights = arrived_flights.select(
        *schedule_columns, is_late("arrdelay").cast("int").alias("is_late")
    )
    departure_hour = magnitude_bin(col("crsdeptime"), 100)
    features = [
        departure_hour,
        *map(col, ["dayofweek", "uniquecarrier", "origin", "dest"]),
    ]
    is_train = col("monthi") <= LAST_TRAINING_MONTH
    model = fit_odds_model(flights.filter(is_train), features, col("is_late") == 1)
    return model.score(flights.filter(~is_train), "late_probability")


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on features known at takeoff; report coefficients and test RMSE."""
    features = ["depdelay", "taxiout", "distance"]
    flights = FLIGHTS.read(spark, data_dir).dropna(subset=["arrdelay", *features])
    is_train = col("monthi") <= LAST_TRAINING_MONTH
    model = fit_least_squares(flights.filter(is_train), features, "arrdelay")

    stat_names = [
        "intercept",
        *(f"{feature}_coef" for feature in features),
        "test_rmse",
    ]
    stat_values = [None] * len(stat_names)
    if model:
        test_error = when(~is_train, model.prediction() - col("arrdelay"))
        stat_values = [
            model.intercept,
            *model.coefficients.values(),
            sqrt(avg(test_error * test_error)),
        ]
    return flights.agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(stat_names, stat_values, strict=True)
        ),
    )
