"""Lending entry points: current state and risk analytics for one run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paisaline.jobs.common import RUN_DATE, applications, installments, loans, staged
from paisaline.plans import events, lending


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder).select(
        "topic", "event_id", "event_type", "aggregate_id", "sequence", "event_time_utc", "loaded_at",
        "kafka_offset", "customer_id", "lender_id", "amount_paise", "payment_ref", "installment_no",
        "data_json", "state_json")


def loans_current(spark: SparkSession, folder: str) -> DataFrame:
    return loans(spark, folder).select(
        "loan_id", "sequence", "customer_id", "lender_id", "product_code", "status", "principal_paise",
        "emi_paise", "outstanding_principal_paise", "disbursed_at", "closed_at", "disbursal_date",
        "closed_date", "written_off_date", "last_event_type")


def applications_current(spark: SparkSession, folder: str) -> DataFrame:
    return applications(spark, folder).select(
        "application_id", "sequence", "customer_id", "product_code", "channel", "lender_id", "status",
        "requested_amount_paise", "approved_amount_paise", "submitted_at", "disbursed_at", "submitted_date",
        "loan_id")


def explode_installments(spark: SparkSession, folder: str) -> DataFrame:
    return installments(spark, folder).select(
        "loan_id", "installment_no", "customer_id", "lender_id", "product_code", "loan_status", "due_date",
        "principal_due_paise", "interest_due_paise", "emi_due_paise", "paid_paise", "fully_paid_at",
        "bounce_count", "last_bounce_reason")


def money_movements(spark: SparkSession, folder: str) -> DataFrame:
    return events.money_movements(staged(spark, folder)).select(
        "item_id", "business_unit", "vendor", "business_date", "movement_type", "direction", "amount_paise",
        "payment_ref", "customer_id", "entity_id", "event_time_utc")


def loan_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.loan_daily(loans(spark, folder), run_date)


def loan_daily_range(spark: SparkSession, folder: str, start="2026-04-01", end=RUN_DATE) -> DataFrame:
    return lending.loan_daily_range(loans(spark, folder), start, end).select(
        "as_of_date", "loan_id", "pos_paise", "overdue_paise", "dpd", "dpd_bucket", "is_npa", "npa_since_date")


def loan_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return lending.loan_milestones(loans(spark, folder)).select(
        "loan_id", "lender_id", "product_code", "cohort_month", "principal_paise", "status",
        "is_cancelled_cooling_off", "first_due_date", "first_dpd1_date", "first_dpd31_date", "first_dpd61_date",
        "first_dpd91_date", "fpd30_date")


def portfolio_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.portfolio_daily(lending.loan_daily(loans(spark, folder), run_date))


def par_ratios(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.par_ratios(lending.loan_daily(loans(spark, folder), run_date))


def disbursals_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.disbursals_daily(loans(spark, folder), applications(spark, folder), run_date)


def disbursal_ticket_and_rate(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.disbursal_ticket_and_rate(disbursals_daily(spark, folder, run_date))


def funnel_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.funnel_daily(applications(spark, folder), run_date)


def collections_daily(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.collections_daily(installments(spark, folder), run_date)


def collection_efficiency(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.collection_efficiency(collections_daily(spark, folder, run_date))


def vintage_curves(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.vintage_curves(lending.loan_milestones(loans(spark, folder)), run_date)


def vintage_rates(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.vintage_rates(vintage_curves(spark, folder, run_date))


def roll_rates(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.roll_rates(loans(spark, folder), run_date)


def roll_rate_shares(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    return lending.roll_rate_shares(roll_rates(spark, folder, run_date))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lending.customer_summary(loans(spark, folder)).drop("source_loaded_at")
