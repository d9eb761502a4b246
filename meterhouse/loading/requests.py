"""Run backfill requests, handling overlapping, duplicate and malformed ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, struct, when

from meterhouse.functions.times import month_range, parse_month
from meterhouse.loading.monthly import MonthlyLoader
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import SERVICES, Service
from meterhouse.session import run_concurrently, create_small_dataframe


def expand_requests(requests_df: DataFrame) -> DataFrame:
    """Explode each request into one row per ``file_month`` in its range.

    A rejected request yields a single row with a null month and the reason in ``refusal``:
    ``invalid`` for a malformed month or unknown service, ``empty`` for a start after the end.
    """
    is_valid = expr("first_month IS NOT NULL AND last_month IS NOT NULL") & col(
        "service"
    ).isin([service.name for service in SERVICES])
    rejection_reason = when(~is_valid, "invalid").when(
        expr("first_month > last_month"), "empty"
    )
    months = when(is_valid, month_range("first_month", "last_month"))
    return requests_df.withColumns(
        {
            "first_month": parse_month("start_month"),
            "last_month": parse_month("end_month"),
        }
    ).select(
        "request_id",
        "requested_at",
        "service",
        rejection_reason.alias("refusal"),
        explode_outer(months).alias("file_month"),
    )


def run_requests(loader: MonthlyLoader, requests_df: DataFrame) -> DataFrame:
    """Run requests ordered by ``requested_at`` and ``request_id``, and report each month's status.

    Only the first request for a file can insert rows, so each file is read once and each service
    needs a single load regardless of the number of requests.
    """
    spark = loader.spark
    expanded_df = expand_requests(requests_df)
    published_df = create_small_dataframe(
        spark,
        ((s.name, month) for s in SERVICES for month in loader.published_months(s)),
        "service string, file_month date",
    )
    first_requests = (
        expanded_df.join(broadcast_if_small(published_df), ["service", "file_month"])
        .groupBy("service", "file_month")
        .agg(F.min(struct("requested_at", "request_id")).alias("first"))
        .collect()
    )
    first_requests.sort(key=lambda row: (row.first, row.file_month))

    def load_service(service: Service) -> list[tuple]:
        service_requests = [
            row for row in first_requests if row.service == service.name
        ]
        results = loader.load_months(
            service, [row.file_month for row in service_requests]
        )
        return [
            (
                result.service,
                result.file_month,
                row.first.request_id,
                result.status,
                result.rows_inserted,
            )
            for row, result in zip(service_requests, results)
        ]

    outcomes_df = create_small_dataframe(
        spark,
        (
            outcome
            for outcomes in run_concurrently(spark, load_service, SERVICES)
            for outcome in outcomes
        ),
        "service string, file_month date, loaded_by bigint, outcome string, inserted bigint",
    )
    joined_df = expanded_df.join(
        broadcast_if_small(outcomes_df), ["service", "file_month"], "left"
    )
    return joined_df.selectExpr(
        "request_id",
        "file_month",
        "service",
        "coalesce(refusal, outcome, 'missing') AS status",
        "if(request_id = loaded_by, inserted, 0L) AS rows_inserted",
    )
