"""Shared inputs of the job entry points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paisaline.plans import events
from paisaline.sources.tables import read_table

# The landing extract covers business days up to RUN_DATE; jobs that need a
# clock use NOW (UTC), the time the extract's last scheduled run started.
RUN_DATE = dt.date(2026, 6, 30)
NOW = dt.datetime(2026, 6, 30, 20, 30)
# Loads before this instant (UTC) form the stored tables in incremental jobs;
# later loads are the incoming batch.
BATCH_CUT = dt.datetime(2026, 6, 29, 0, 0)


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def lending_events(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "lending_events")


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return events.stage_events(lending_events(spark, folder))


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return events.loans_current(lending_events(spark, folder))


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return events.applications_current(lending_events(spark, folder))


def installments(spark: SparkSession, folder: str) -> DataFrame:
    return events.explode_installments(loans(spark, folder))
